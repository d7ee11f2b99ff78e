"""Helpers for building small synthetic test corpora."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = "id kept host salt row row_key size draw copies clean words signature language count weight secrets".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "\0",
    "\N{TOOTH} naïve\xa0Ünïcode \N{BYTE ORDER MARK}漢字",
    "x" * 70_000,
]

_SYLLABLES = {
    "en": "th he in er an re on wh ing ly ed sh".split(),
    "de": "sch ung keit ver ein zu ach ö ü ß pf ge".split(),
    "fr": "eau ou é è ment que oi ç aux ier ai ê".split(),
}


def prose(seed: int, words: int = 80, language: str = "en") -> str:
    """Generate text from synthetic words that resemble the given language and rarely repeat."""
    rng = Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: list[dict | str | None]) -> DataFrame:
    """Build a DataFrame from texts or dicts of column overrides, with extra columns to expose name collisions."""
    overrides = [row if isinstance(row, dict) else {"text": row} for row in rows]
    records = [
        {
            "doc_id": i,
            "lang": "en",
            "source": "web",
            "n_chars": len(row["text"] or ""),
            **row,
        }
        for i, row in enumerate(overrides)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(records, CORPUS_SCHEMA)).coalesce(2)
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("unrelated")))


def edge_case_rows() -> list[dict]:
    """Return rows with edge-case texts, a null in each column, a duplicate row, a duplicate ID and a very long text."""
    return [
        *({"text": text} for text in EDGE_CASE_TEXTS),
        *(
            {"text": prose(i), column: None}
            for i, column in enumerate(["doc_id", "lang", "source", "n_chars"])
        ),
        *[{"doc_id": 100, "text": prose(100)}] * 2,
        *({"doc_id": 101, "text": prose(seed)} for seed in (101, 102)),
        {"doc_id": 2**63 - 1, "text": prose(103, words=120_000)},
    ]
