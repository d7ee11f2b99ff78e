"""Tests for secret detection against a reference regex scan. All keys and passwords are synthetic."""

import hashlib
import math
import re
import string
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from labtally.llm.queries import read_table, secret_report
from labtally.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    max_window_entropy,
    redact_text,
)
from tests.llm.corpus import edge_case_rows
from tests.results import get_physical_plan

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
BASE64 = string.ascii_letters + string.digits + "+/"


def key(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


def find_reference_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def assert_matches_reference_scan(spark, data_dir: str) -> None:
    rows = (
        secret_report(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert sum(row.n_assign for row in rows) > 0
    for row in rows:
        spans = find_reference_spans(row.text)
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_PATTERNS))
        ] == spans
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def findings(
    table, texts: list[str], scanner: SecretScanner = SecretScanner()
) -> list[list[tuple]]:
    return [
        row.secrets for row in sorted(find_secrets(table(texts), scanner).collect())
    ]


def test_known_patterns_match_reference_scan_on_random_texts(spark, table, tmp_path):
    parts = [
        "token",
        "Api_Key",
        "paſſword",
        "=",
        " : ",
        '"',
        "AKIA",
        "Z9" * 3,
        "0a" * 8,
        "x",
        " ",
        "\n",
        "\N{TOOTH}",
    ]
    texts = ["".join(Random(size).choices(parts, k=size % 60)) for size in range(400)]
    texts += [
        None,
        "token=token = 12345678",
        "token=1234567",
        "token=12345678",
        "é AKIA0123456789AB " * 3000,
    ]
    table(texts).write.parquet(str(tmp_path / "documents.parquet"))

    assert_matches_reference_scan(spark, str(tmp_path))


def test_sample_matches_reference_scan_without_python_udfs_or_shuffle(spark, sample):
    report_df = secret_report(spark, sample)

    assert_matches_reference_scan(spark, sample)
    assert report_df.filter("spans != '' AND n_assign + n_access + n_hex = 0").isEmpty()
    assert not any(
        node in get_physical_plan(report_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    runs = [
        "a" * 30,
        "abcdefgh",
        *(key("aaabbcdefgh", length, length) for length in [*range(40), 3000]),
    ]

    entropy_df = spark.createDataFrame(zip(runs), "run string").select(
        "run", max_window_entropy(F.col("run"), "abcdefgh", 8)
    )

    for run, max_entropy in entropy_df.collect():
        assert max_entropy == pytest.approx(
            max((entropy(run[i : i + 8]) for i in range(len(run) - 7)), default=None)
        )


def test_detects_each_entropy_class_even_inside_low_entropy_token(table):
    texts = [
        f"é key_{key('0123456789ABCDEF', 24)}.",
        key(string.ascii_uppercase + "234567", 26),
        f"{'z' * 190}{key(BASE64, 24)}{'z' * 210}",
    ]

    assert findings(table, texts) == [
        [("entropy_hex", 2, 30)],
        [("entropy_base32", 0, 26)],
        [("entropy_base64", 0, 424)],
    ]


def test_detects_nearly_all_random_keys(table):
    assert (
        sum(map(bool, findings(table, [key(BASE64, 32, seed) for seed in range(200)])))
        >= 196
    )


def test_allowlist_suppresses_benign_tokens_but_not_known_patterns(table):
    allowed_token = key(BASE64, 30)
    access_key = f"AKIA{'EXAMPLE' * 2}"
    benign_tokens = [
        "org/v2/2024/the-quick-brown-fox-jumps",
        "QuickBrownFoxJumpsOverLazyDog",
        "3f2b8c1e-9d47-4a60-b5e2-7c08d19f6a34",
        f"sha384-{key(BASE64, 64)}",
        BASE64,
        allowed_token,
    ]

    assert findings(
        table,
        [*benign_tokens, access_key],
        SecretScanner(allowed_values=(allowed_token, access_key)),
    ) == [
        *[[]] * len(benign_tokens),
        [("access", 0, 18)],
    ]
    assert all(findings(table, benign_tokens, SecretScanner(allowed_patterns=())))


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(table):
    digest = key("0123456789abcdef", 40)
    access_key = f"AKIA{'Z' * 16}"
    expected = {
        f'\N{TOOTH} token = "{digest}" é': '\N{TOOTH} [SECRET]" é',
        f"\N{BYTE ORDER MARK}{access_key}\N{BYTE ORDER MARK}\n": "\N{BYTE ORDER MARK}[SECRET]\N{BYTE ORDER MARK}\n",
        f"{access_key}{'a' * 32} {access_key}": "[SECRET] [SECRET]",
        "the token is short": "the token is short",
        "": "",
        None: None,
    }

    assert (
        dict(table(list(expected)).select("text", redact_text(F.col("text"))).collect())
        == expected
    )


def test_edge_case_rows_have_no_secrets(odd_documents, table):
    assert [row.secrets for row in find_secrets(odd_documents).collect()] == [[]] * len(
        edge_case_rows()
    )
    assert find_secrets(table([])).collect() == []
