"""Detect and redact credentials using only built-in DataFrame functions, without a shuffle.

Known secret formats are matched by regex. Unknown formats are detected by entropy: a window slides over
every long token, once per character class, and the token is reported if the Shannon entropy of any
window reaches the class's threshold. An allowlist suppresses harmless high-entropy tokens.
"""

import codecs
import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.expressions import let, prefix_sums
from labtally.llm.texts import select_id_and_text


class SecretPattern(NamedTuple):
    """A known secret format. A match is dropped if its ``group`` has fewer than ``least_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


class CharacterClass(NamedTuple):
    """An ASCII alphabet used in generated keys, with its window size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    threshold: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.4),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)
ALLOWED_PATTERNS = (
    # Numbers and dates.
    r"^[0-9_/+-]+$",
    # Words, and identifiers, paths and slugs made of them.
    r"^(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z0-9])(?:[A-Z]++|v?[0-9]++|[a-z])(?![A-Za-z0-9])|[_/+-])++$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Integrity digests of public files.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential letters or digits.
    r"(?i:example|placeholder|abcdefgh|01234567)",
)

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int>>"
_FIXED_POINT_SCALE = 1 << 32
_WINDOWS_PER_CHUNK = 200


@dataclass(frozen=True)
class SecretScanner:
    """Secret detection rules. The allowlist (Java regexes and exact values) never suppresses a known format."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_patterns: tuple[str, ...] = ALLOWED_PATTERNS
    allowed_values: tuple[str, ...] = ()

    def spans(self, text: Column) -> Column:
        """Return all findings in ``text`` as an array of ``(kind, start, end)`` structs, empty for null text.

        Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start, then
        by rule order. Matches of a single pattern are leftmost and non-overlapping. High-entropy tokens don't
        overlap each other either, and each is reported in full under the first character class that flags it.
        """
        kinds = F.lit([rule.kind for rule in (*self.shapes, *self.classes)])

        def find_spans(non_null_text: Column) -> Column:
            pattern_spans = [
                _find_match_spans(
                    non_null_text, rule.pattern, _make_match_ranker(rule, rank)
                )
                for rank, rule in enumerate(self.shapes)
            ]
            return F.sort_array(
                F.concat(
                    *pattern_spans,
                    _find_match_spans(
                        non_null_text, self._token_pattern(), self._class_rank
                    ),
                )
            )

        def label_span(span: Column) -> Column:
            return F.struct(
                kinds[span["rank"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return F.transform(let(F.coalesce(text, F.lit("")), find_spans), label_span)

    def _token_pattern(self) -> str:
        return _build_run_pattern(
            "".join(rule.alphabet for rule in self.classes),
            min(rule.window for rule in self.classes),
        )

    def _class_rank(self, token: Column) -> Column:
        def has_high_entropy(char_class: CharacterClass) -> Column:
            runs = F.regexp_extract_all(
                token,
                F.lit(_build_run_pattern(char_class.alphabet, char_class.window)),
                0,
            )
            return F.exists(
                runs,
                lambda run: ~self._allows(run)
                & _reaches_entropy_threshold(run, char_class),
            )

        ranks = [
            F.when(has_high_entropy(rule), rank)
            for rank, rule in enumerate(self.classes, len(self.shapes))
        ]
        return F.when(~self._allows(token), F.coalesce(*ranks))

    def _allows(self, token: Column) -> Column:
        allowlist_regex = (
            "|".join(f"(?:{pattern})" for pattern in self.allowed_patterns) or "(?!)"
        )
        return token.isin(*self.allowed_values) | token.rlike(allowlist_regex)


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and a ``secrets`` array produced by :meth:`SecretScanner.spans`.

    Null, empty or secret-free text yields an empty array. Rows are scanned independently, so null and
    duplicate ids pass through and empty input yields no rows. Other columns are ignored.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return texts.select(
        F.col("id").alias(id_column), scanner.spans(F.col("text")).alias("secrets")
    )


def redact_text(
    text: Column,
    scanner: SecretScanner = SecretScanner(),
    replacement: str = "[SECRET]",
) -> Column:
    """Replace each group of adjacent or overlapping secrets in ``text`` with ``replacement``. Nulls are preserved."""

    def replace_spans(spans: Column, utf32_bytes: Column) -> Column:
        """Join the gaps between secrets. With starts and ends sorted separately, a gap is an end before the next start."""
        ends = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
        starts = F.concat(spans["start"], F.array(F.length(text)))

        def extract_gap(end: Column, start: Column) -> Column:
            gap_bytes = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32_bytes, 4 * end + 1, 4 * (start - end)),
            )
            return F.when(
                (end < start) | (end == 0) | (4 * start == F.length(utf32_bytes)),
                F.decode(gap_bytes, "UTF-32"),
            )

        return F.array_join(F.zip_with(ends, starts, extract_gap), replacement)

    def redact(spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing doesn't require a scan from the start of the text.
        redacted = let(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: replace_spans(spans, utf32_bytes),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return let(scanner.spans(text), redact)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of ``run``.

    ``run`` must contain only characters from ``alphabet``; if it is shorter than ``window``, the result is null.
    A window's entropy is ``log2(window) - load / window``, where ``load`` is the sum of ``c * log2(c)``
    over its character counts. Each step changes two counts, so only those two terms are updated. The sum
    is a fixed-point integer to avoid accumulating rounding error over a long run.
    """
    terms = F.lit(
        [
            round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
            for count in range(window + 2)
        ]
    )

    def make_state(counts: Column, load: Column, min_load: Column) -> Column:
        return F.struct(
            counts.alias("counts"), load.alias("load"), min_load.alias("least_load")
        )

    def update_count(
        state: Column, symbol: Column, delta: int, min_load: Column
    ) -> Column:
        counts = state["counts"]
        count = F.element_at(state["counts"], symbol)
        parts = (
            F.slice(counts, 1, symbol - 1),
            F.array(count + delta),
            F.slice(counts, symbol + 1, len(alphabet)),
        )
        return make_state(
            F.concat(*parts),
            state["load"] + terms[count + delta] - terms[count],
            min_load,
        )

    def slide_window(state: Column, step: Column) -> Column:
        def evict_oldest(updated_state: Column) -> Column:
            next_state = update_count(
                updated_state,
                step["leaving"],
                -1,
                F.least(updated_state["least_load"], updated_state["load"]),
            )
            return F.when(step["leaving"].isNull(), updated_state).otherwise(next_state)

        return let(
            update_count(state, step["entering"], 1, state["least_load"]), evict_oldest
        )

    def compute_min_load(symbols: Column) -> Column:
        def make_step(symbol: Column, index: Column) -> Column:
            return F.struct(
                symbol.alias("entering"),
                F.get(symbols, index - window + 1).alias("leaving"),
            )

        empty_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0), F.lit(None)
        )
        initial_state = empty_state.cast(
            "struct<counts:array<int>,load:bigint,least_load:bigint>"
        )
        return F.aggregate(
            F.transform(symbols, make_step), initial_state, slide_window
        )["least_load"]

    symbols = F.transform(
        F.regexp_extract_all(run, F.lit("."), 0),
        lambda char: F.position(char, F.lit(alphabet)),
    )
    return math.log2(window) - let(symbols, compute_min_load) / (
        window * _FIXED_POINT_SCALE
    )


def _reaches_entropy_threshold(run: Column, char_class: CharacterClass) -> Column:
    """Check whether any window reaches the threshold, scanning overlapping chunks to short-circuit on the first hit."""
    _, alphabet, window, threshold = char_class

    def scan_chunks(run_bytes: Column) -> Column:
        def check_chunk(start: Column) -> Column:
            chunk = F.substring(run_bytes, start, _WINDOWS_PER_CHUNK + window - 1).cast(
                "string"
            )
            return max_window_entropy(chunk, alphabet, window) >= threshold

        return F.exists(
            F.sequence(
                F.lit(1), F.length(run_bytes) - window + 1, F.lit(_WINDOWS_PER_CHUNK)
            ),
            check_chunk,
        )

    return let(run.cast("binary"), scan_chunks)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    """Build a regex for maximal runs of ``alphabet``. The lookbehind avoids retrying a short run at each character."""
    escaped_chars = "".join(
        f"\\x{{{ord(character):x}}}" for character in sorted(set(alphabet))
    )
    return f"(?<![{escaped_chars}])[{escaped_chars}]{{{min_length},}}"


def _make_match_ranker(rule: SecretPattern, rank: int) -> Callable[[Column], Column]:
    def rank_match(match: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.when(F.length(value) >= rule.least_length, rank)

    return rank_match


def _find_match_spans(
    text: Column, pattern: str, rank_match: Callable[[Column], Column]
) -> Column:
    """Return the spans of the matches of ``pattern`` that have a non-null rank.

    Spark returns the matches and the gaps between them but not their offsets, so these are prefix sums of the lengths.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            F.slice(ends, 2, F.size(matches)),
            lambda match, end: F.struct(end - F.length(match), rank_match(match), end),
        )
        ranked_spans = F.filter(
            spans.cast(_SPANS_TYPE), lambda span: span["rank"].isNotNull()
        )
        return F.when(F.size(matches) > 0, ranked_spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)
