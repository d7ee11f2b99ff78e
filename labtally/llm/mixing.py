"""Mix sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each document has a deterministic sampling hash, ``draw``. A source is repeated in full as many times as
fit in its target, and the remainder is filled with documents whose hash is below a threshold. To find the
threshold, tokens are summed by source and by the leading bits of the hash. Only the bucket containing the
target is then subdivided by the next bits, until it holds a single document. Multiple budgets share these
passes, and their mixes are nested: a larger budget includes every copy selected by a smaller one. No task
processes all sources, so this scales to as many sources as there are hosts in a web crawl.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.texts import WORD_PATTERN
from labtally.operators.joins import lookup
from labtally.sources.scratch import ScratchDir

_DRAW_BITS = 60
_QUOTA_KEYS = ["source", "budget"]
# Use decimals so that the sum of weights doesn't depend on aggregation order.
_WEIGHT_TYPE = "decimal(38,15)"


@dataclass(frozen=True)
class Corpus:
    """Documents to mix. Document size comes from ``size_column`` if set, otherwise from the full text's word count."""

    docs: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"
    size_column: str | None = None
    seed: int = 0

    def drawn(self, *columns: Column) -> DataFrame:
        """Select each row's ``source``, its sampling hash ``draw`` and the given ``columns``."""
        sampling_hash = F.shiftrightunsigned(
            F.xxhash64(self.id_column, self.text_column, F.lit(self.seed)),
            64 - _DRAW_BITS,
        )
        return self.docs.select(
            _source_key(self.source_column), sampling_hash.alias("draw"), *columns
        )

    def size(self) -> Column:
        """Return each row's token count, replacing null or negative counts with 0."""
        size = (
            F.col(self.size_column)
            if self.size_column
            else F.regexp_count(self.text_column, F.lit(WORD_PATTERN))
        )
        return F.greatest(size.cast("long"), F.lit(0))


@dataclass(frozen=True)
class MixPlan:
    """Sampling thresholds computed by :func:`plan_mix`. ``budget_index`` indexes its ``budgets`` argument."""

    corpus: Corpus
    sizes: DataFrame
    thresholds: DataFrame

    def allotments(self, budget_index: int = 0) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``."""
        return self._with_copies(self.sizes, budget_index).select(
            F.col("id").alias(self.corpus.id_column),
            *("size", "source_size", "target"),
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            F.col("source.name").alias("source"),
        )

    def documents(self, budget_index: int = 0) -> DataFrame:
        """Return the mixed corpus with all original columns and one row per sampled copy."""
        copies_df = self._with_copies(
            self.corpus.drawn(F.struct("*").alias("row")), budget_index
        )
        return copies_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame, budget_index: int) -> DataFrame:
        joined_df = lookup(
            df,
            self.thresholds.filter(F.col("budget") == budget_index),
            "source",
            "inner",
            ["draw"],
        )
        return joined_df.withColumn(
            "copies",
            F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long"),
        )


def plan_mix(
    corpus: Corpus,
    weights_df: DataFrame,
    budgets: Sequence[float],
    *,
    most_repeats: int = 2,
    bucket_bits: int = 10
) -> MixPlan:
    """Compute each source's token target and hash threshold for each budget (a multiple of the corpus size).

    ``weights_df`` has the columns ``source`` and ``weight`` (rounded to 15 decimal places). Each budget is
    allocated to sources by weight. Targets are capped at ``most_repeats`` times the source's size; the excess
    is redistributed by weight, or left unused if all sources are capped. Documents are never split, so a
    source can miss its target by up to half the size of the document at its threshold.

    Null is treated as a regular source. Sources with no positive weight or no tokens are excluded, and
    null texts have size 0. Rows with the same id and text, including null ids, have the same hash and are
    sampled together. Empty input produces an empty mix. Results are deterministic regardless of
    partitioning, and do not depend on other columns.
    """
    if not budgets or min(budgets) < 0 or most_repeats < 1:
        raise ValueError(
            "a mix needs a budget, none of them negative, and at least one repeat"
        )
    scratch = ScratchDir(corpus.docs.sparkSession, "mix")
    sizes_df = scratch.hold(
        corpus.drawn(F.col(corpus.id_column).alias("id"), corpus.size().alias("size"))
    )
    shift = _DRAW_BITS - bucket_bits
    histogram_df = scratch.hold(_build_histogram(sizes_df, ["source"], shift))
    quotas_df = _compute_quotas(
        scratch.hold(_join_source_weights(histogram_df, weights_df)),
        budgets,
        most_repeats,
    )

    boundaries_df = scratch.hold(
        _find_boundary_buckets(
            histogram_df.join(quotas_df.select(*_QUOTA_KEYS, "wanted"), "source")
        )
    )
    has_single_hash = F.col("first_draw") == F.col("last_draw")
    resolved_df = boundaries_df.filter(has_single_hash)
    while not boundaries_df.filter(~has_single_hash).isEmpty():
        shift = max(shift - bucket_bits, 0)
        unresolved_df = boundaries_df.filter(~has_single_hash).drop("tokens")
        candidates_df = lookup(
            sizes_df, unresolved_df, "source", "inner", ["draw"]
        ).filter("draw BETWEEN first_draw AND last_draw")
        boundaries_df = scratch.hold(
            _find_boundary_buckets(
                _build_histogram(candidates_df, [*_QUOTA_KEYS, "wanted"], shift)
            )
        )
        resolved_df = resolved_df.union(boundaries_df.filter(has_single_hash))

    threshold = F.col("first_draw") + (2 * F.col("wanted") >= F.col("tokens")).cast(
        "long"
    )
    thresholds_df = quotas_df.join(
        resolved_df.select(*_QUOTA_KEYS, threshold.alias("threshold")),
        _QUOTA_KEYS,
        "left",
    )
    return MixPlan(
        corpus,
        sizes_df,
        scratch.hold(thresholds_df.drop("wanted").fillna({"threshold": 0})),
    )


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources of ``docs``, in code point order with nulls last.

    Sources are numbered within range partitions, so only one count per partition is collected to the driver.
    """
    sort_order = F.asc_nulls_last("source")
    names_df = (
        docs.select(F.col(source_column).cast("string").alias("source"))
        .distinct()
        .repartitionByRange(sort_order)
    )
    sources_df = ScratchDir(docs.sparkSession, "sources").hold(
        names_df.withColumn("part", F.spark_partition_id())
    )
    counts = dict(sources_df.groupBy("part").count().collect())
    partition_offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    start_index = F.lit([offset % len(weights) for offset in partition_offsets])[
        F.col("part")
    ]
    position = (
        start_index
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
        - 1
    )
    return sources_df.select(
        "source", F.lit(list(weights))[position % len(weights)].alias("weight")
    )


def _source_key(column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(column).cast("string").alias("name")).alias("source")


def _build_histogram(sizes_df: DataFrame, keys: Sequence[str], shift: int) -> DataFrame:
    return sizes_df.groupBy(*keys, F.shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("first_draw"),
        F.max("draw").alias("last_draw"),
    )


def _join_source_weights(histogram_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each source's size and the sum of its positive weights (null if it has none)."""
    weight = F.col("weight").try_cast(_WEIGHT_TYPE)
    positive_weights_df = (
        weights_df.filter(weight > 0)
        .groupBy(_source_key("source"))
        .agg(F.sum(weight).alias("weight"))
    )
    return (
        histogram_df.groupBy("source")
        .agg(F.sum("tokens").alias("source_size"))
        .join(positive_weights_df, "source", "left")
    )


def _solve_tokens_per_weight(
    sources_df: DataFrame, budget: float, most_repeats: int
) -> float:
    """Solve for the tokens per unit of weight that exhaust the budget, subject to each source's repeat cap.

    Each iteration runs one aggregation to find the capped sources, then divides the remaining budget among
    the others. This is Newton's method, and converges in a few iterations regardless of the number of sources.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    tokens_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_capped = size * most_repeats <= weight.cast("double") * tokens_per_weight
        num_uncapped, uncapped_weight, capped_size, total_size = sources_df.agg(
            F.count_if(~is_capped),
            F.sum(F.when(~is_capped, weight)),
            F.sum(F.when(is_capped, size)),
            F.sum(size),
        ).first()
        if not num_uncapped:
            return math.inf
        if num_uncapped == prev_num_uncapped:
            return tokens_per_weight
        remaining_tokens = budget * total_size - most_repeats * (capped_size or 0)
        tokens_per_weight = max(
            tokens_per_weight, remaining_tokens / float(uncapped_weight)
        )
        prev_num_uncapped = num_uncapped


def _compute_quotas(
    sources_df: DataFrame, budgets: Sequence[float], most_repeats: int
) -> DataFrame:
    """Compute the token target, number of full passes and remaining tokens for each source and budget."""
    size = F.col("source_size")
    uncapped_target = F.col("weight").cast("double") * F.col("level")
    tokens_per_weight = [
        _solve_tokens_per_weight(sources_df, budget, most_repeats) for budget in budgets
    ]
    quotas_df = sources_df.select(
        "*", F.posexplode(F.lit(tokens_per_weight)).alias("budget", "level")
    )
    quotas_df = quotas_df.withColumn(
        "target", F.least(size * float(most_repeats), F.zeroifnull(uncapped_target))
    )
    quotas_df = quotas_df.withColumn(
        "passes", F.zeroifnull(F.floor(F.try_divide("target", size)))
    )
    return quotas_df.select(
        *_QUOTA_KEYS,
        size,
        "target",
        "passes",
        (F.col("target") - F.col("passes") * size).alias("wanted"),
    )


def _find_boundary_buckets(histogram_df: DataFrame) -> DataFrame:
    """Find the bucket where the cumulative token count reaches each quota, and the tokens needed from that bucket."""
    preceding_window = (
        Window.partitionBy(*_QUOTA_KEYS)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets_df = histogram_df.withColumn(
        "wanted", F.col("wanted") - F.zeroifnull(F.sum("tokens").over(preceding_window))
    )
    boundaries_df = buckets_df.filter(
        (F.col("wanted") > 0) & (F.col("wanted") <= F.col("tokens"))
    )
    return boundaries_df.select(
        *_QUOTA_KEYS, "wanted", "tokens", "first_draw", "last_draw"
    )
