"""Document-level and host-level quality filters, implemented with DataFrame functions only.

The base rules reject a document directly. The other rules are too coarse for that, since a good page may contain
code or a table, but a host is rejected entirely if most of its pages fail at least one rule. Failure rates are
shrunk towards a beta prior fitted to all hosts, so that a small host isn't rejected over two bad pages.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.addresses import extract_domain, extract_host
from labtally.llm.texts import WORD_PATTERN, select_id_and_text
from labtally.operators.joins import lookup_large
from labtally.sources.scratch import ScratchDir

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_FIELDS = ("first", "second", "third")
# Bounds on the prior's effective sample size: at least that of a uniform prior, but never outweighing a large host.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics and for the fraction of a host's documents allowed to fail a rule."""

    least_words: int = 50
    most_repeated_percent: int = 50
    most_symbols_per_word: float = 0.1
    most_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 12)
    most_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions that reject a document directly, keyed by rule name."""
        return {
            "too_short": F.col("n_words") < self.least_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.most_repeated_percent * F.col("n_words"),
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions that count towards a host's failure rate, keyed by rule name."""
        num_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return self.base_failures() | {
            "symbols": F.col("n_symbols") > self.most_symbols_per_word * num_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.most_duplicate_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * num_words, max_length * num_words
            ),
        }


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, parameterized by its mean and effective sample size in documents."""

    mean: float
    strength: float

    def shrunk(self, num_failures: Column, num_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (num_failures + self.mean * self.strength) / (num_docs + self.strength)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    address_column: str = "source",
    pool_subdomains: bool = False,
) -> DataFrame:
    """Return each row's id, metrics from :func:`compute_text_metrics`, ``base_failed``, ``kept`` and diagnostics.

    The diagnostics are ``failed_rules``, ``host``, ``host_failure_rate`` (after shrinkage) and ``host_ok``. A
    document is kept if it passes the base rules and its host's failure rate is at or below the threshold. The
    address is a URL or a bare hostname, and ``pool_subdomains`` groups by registered domain instead of host.
    The texts are read once and never shuffled.

    A null text has no words and fails. A row without a host has a null rate and is evaluated on the base
    rules only. Null and duplicate ids pass through, and duplicate rows each count towards their host.
    Empty input returns no rows, and other columns are ignored.
    """
    scratch = ScratchDir(docs.sparkSession, "quality")
    host = extract_host(F.col(address_column))
    texts = select_id_and_text(
        docs,
        id_column,
        text_column,
        (extract_domain(host) if pool_subdomains else host).alias("host"),
    )
    failed_rules = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in rules.failures().items())
        )
    )
    metrics = scratch.hold(compute_text_metrics(texts)).withColumn(
        "failed_rules", failed_rules
    )

    by_host = metrics.filter(F.isnotnull("host")).groupBy("host")
    host_stats = scratch.hold(
        by_host.agg(
            F.count("*").alias("n"),
            F.count_if(F.size("failed_rules") > 0).alias("failed"),
        )
    )
    failure_rates = host_stats.select(
        "host",
        fit_beta_prior(host_stats)
        .shrunk(F.col("failed"), F.col("n"))
        .alias("host_failure_rate"),
    )

    base_failed = reduce(or_, rules.base_failures().values())
    host_ok = F.coalesce(
        F.col("host_failure_rate") <= rules.most_host_failure_rate, F.lit(True)
    )
    return lookup_large(metrics, failure_rates, "host", "left", ["id"]).select(
        F.col("id").alias(id_column),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & host_ok).alias("kept"),
        *("failed_rules", "host", "host_failure_rate"),
        host_ok.alias("host_ok"),
    )


def compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with exact counts computed over the full text.

    ``n_words`` and ``word_chars`` count the words and their code points, and ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_lines`` counts the lines containing a word, and ``n_dup_lines`` counts those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by a word trigram that occurs
    more than once in the text.
    """
    passthrough_columns = df.drop("text").columns
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    tokenized = df.select(
        *passthrough_columns,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
    }
    metrics = tokenized.select(
        *passthrough_columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _sorted_windows(words).alias("windows"),
    )
    return metrics.withColumn(
        "n_repeat_words", _count_repeated_words(F.col("windows")).cast("long")
    ).drop("windows")


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior by the method of moments to per-host document (``n``) and failure (``failed``) counts.

    Overdispersion, the between-host variance beyond sampling noise, determines how informative a host's own
    counts are. Less overdispersion gives a stronger prior.
    """
    n = F.col("n").cast("double")
    failed = F.col("failed").cast("double")
    moments = host_stats.agg(
        F.count("*"), F.sum(n), F.sum(n * n), F.sum(failed), F.sum(failed * failed / n)
    )
    num_hosts, num_docs, squared_sizes, num_failures, squared_failures = moments.first()
    if not num_hosts:
        return BetaPrior(0.0, _LEAST_STRENGTH)
    mean = num_failures / num_docs
    bernoulli_variance = mean * (1 - mean)
    overdispersion = (
        squared_failures - num_docs * mean**2 - (num_hosts - 1) * bernoulli_variance
    )
    max_overdispersion = bernoulli_variance * (
        num_docs - squared_sizes / num_docs - (num_hosts - 1)
    )
    strength = (
        max_overdispersion / overdispersion - 1
        if overdispersion > 0 and max_overdispersion > 0
        else _MOST_STRENGTH
    )
    return BetaPrior(mean, min(max(strength, _LEAST_STRENGTH), _MOST_STRENGTH))


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_windows = F.greatest(F.size(words) - len(_WINDOW_FIELDS) + 1, F.lit(0))
    shifted = [
        F.slice(words, start, num_windows).alias(name)
        for start, name in enumerate(_WINDOW_FIELDS, 1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *shifted,
            F.slice(F.sequence(F.lit(0), num_windows), 1, num_windows).alias("place"),
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def get_repeated_positions(window: Column, next_window: Column) -> Column:
        is_duplicate = reduce(
            Column.__and__,
            (window[name] == next_window[name] for name in reversed(_WINDOW_FIELDS)),
        )
        positions = [
            trigram["place"] + offset
            for trigram in (window, next_window)
            for offset in range(len(_WINDOW_FIELDS))
        ]
        return F.when(is_duplicate, F.array(*positions))

    positions = F.zip_with(
        windows, F.slice(windows, 2, F.size(windows)), get_repeated_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(positions))))
