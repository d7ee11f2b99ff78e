"""Language identification that combines text, declared language and host-based priors.

For each language, the posterior is proportional to the product of three terms:

- the likelihood of the text, from a naive Bayes model of byte trigrams;
- the likelihood of the language declared in the markup, estimated from how often declarations agree
  with texts across the corpus, so that a template's default "en" carries little weight;
- a hierarchical prior over corpus, top-level domain (TLD), domain and host. Each level is smoothed
  towards its parent, and country-code TLDs boost the languages of their country.

The text likelihood dominates for long texts, while the other terms disambiguate short ones. An additional
class, :data:`UNDETERMINED`, has a uniform trigram distribution and is predicted when no known language fits.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.addresses import extract_domain, extract_host, extract_tld
from labtally.llm.expressions import let
from labtally.llm.groups import with_group_totals
from labtally.llm.ragged import segment_sums
from labtally.llm.texts import (
    select_id_and_text,
    map_batches,
    map_texts,
    read_uints_at,
    pack_texts,
    slice_by_bytes,
)
from labtally.operators.joins import lookup_large
from labtally.sources.scratch import ScratchDir

UNDETERMINED = "und"
MOST_LANGUAGES = 500

# Country-code TLDs associated with each language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "ch", "de"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("be", "ca", "ch", "fr"),
    "it": ("ch", "it"),
    "ja": ("jp",),
    "nl": ("be", "nl"),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_TRIGRAM_BITS = 16
_NUM_TRIGRAM_BUCKETS = 1 << _TRIGRAM_BITS
# Lowercases ASCII letters, preserves non-ASCII bytes and maps all other bytes to the separator, 0.
_LETTER_LOOKUP = np.array(
    [
        byte if byte > 127 or chr(byte).isalpha() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)
_UNSEEN_PROBABILITY_MASS = 0.1
_TLD_PRIOR_ODDS = 20.0
_DECLARATION_RELIABILITY = 0.9
_HOST_LEVELS = ("suffix", "domain", "host")
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
)


@dataclass(frozen=True, eq=False)
class TextModel:
    """Per-language log-likelihood ratios of hashed trigrams, relative to a uniform distribution."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a has-letters mask, then log-probabilities for each language and for :data:`UNDETERMINED`.

        Each byte appears in three trigrams, so the summed weights are divided by three.
        """
        trigrams, offsets = _hash_trigrams(texts)
        scores = np.zeros((len(self.languages) + 1, len(texts)))
        for language_scores, weights in zip(scores, self.weights, strict=False):
            language_scores[:] = (
                segment_sums(weights.take(trigrams), offsets, np.float64) / 3
            )
        return [np.diff(offsets) > 0, *(scores - np.logaddexp.reduce(scores))]


def fit_text_model(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    examples_per_language: int = 5000,
) -> TextModel:
    """Fit a trigram model on a hash-based sample of about ``examples_per_language`` full texts per label.

    Duplicate texts are sampled independently, so they can't dominate the sample. Rows with no label or no
    letters are ignored. If no rows remain, the model has no languages.
    """
    label = F.col("label")
    labelled_df = select_id_and_text(
        docs, id_column, text_column, F.col(label_column).cast("string").alias("label")
    )
    label_counts = (
        labelled_df.filter(~label.isin("", UNDETERMINED))
        .groupBy(label)
        .count()
        .take(MOST_LANGUAGES + 1)
    )
    if len(label_counts) > MOST_LANGUAGES:
        raise ValueError(
            f"{label_column} holds more than {MOST_LANGUAGES} values, so it isn't a language label"
        )
    sample_rates = F.create_map(
        *(
            F.lit(value)
            for name, count in label_counts
            for value in (name, examples_per_language / count)
        )
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("id", "text"), 11) / float(1 << 53)
    sample_df = labelled_df.filter(
        uniform_hash < sample_rates.cast("map<string,double>")[label]
    )

    partial_counts_df = map_batches(
        sample_df, _count_trigrams, "language string, trigram long, uses long"
    )
    counts_table = (
        partial_counts_df.groupBy("language", "trigram")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages, language_indices = np.unique(
        counts_table["language"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), _NUM_TRIGRAM_BUCKETS))
    counts[language_indices, counts_table["trigram"].to_numpy()] = counts_table[
        "uses"
    ].to_numpy()
    likelihood_ratios = (
        1 - _UNSEEN_PROBABILITY_MASS
    ) * _NUM_TRIGRAM_BUCKETS * counts / counts.sum(
        axis=1, keepdims=True
    ) + _UNSEEN_PROBABILITY_MASS
    return TextModel(tuple(languages), np.log(likelihood_ratios).astype(np.float32))


def extract_declared_language(html: Column) -> Column:
    """Return the primary language tag from the ``html`` or Content-Language ``meta`` element, or null if absent."""
    return F.lower(
        F.coalesce(
            *(
                F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
                for pattern in _DECLARATION_PATTERNS
            )
        )
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    address_column: str = "source",
    declared_column: str | None = None,
    smoothing: float = 10.0,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Return each row's id, predicted ``language``, ``confidence``, ``kept``, ``text_language`` and ``host``.

    ``confidence`` is the posterior of ``language``, and ``text_language`` is the prediction from the full
    text alone. ``kept`` is true if a known language reaches ``min_confidence``. In each prior, the parent
    level has a weight of ``smoothing`` documents, and a row is excluded from the counts for its own TLD,
    domain and host. Texts are read once and never shuffled.

    Texts that are null or have no letters are undetermined, have null confidence and aren't kept. Null
    addresses and null or unrecognized declarations contribute no evidence. Ties go to the language that
    sorts first. Null and duplicate ids are preserved, and each duplicate row counts towards its host. Empty
    input produces no rows, and other columns are ignored.
    """
    labels = [*model.languages, UNDETERMINED]
    declared_tag = F.lower(
        F.col(declared_column) if declared_column else F.lit(None).cast("string")
    )
    candidate_tags = [declared_tag, F.regexp_extract(declared_tag, "^[a-z]*", 0)]
    known_tags = F.lit([language.lower() for language in model.languages]).cast(
        "array<string>"
    )
    declared_index = (
        F.coalesce(
            *(F.nullifzero(F.array_position(known_tags, tag)) for tag in candidate_tags)
        )
        - 1
    )
    texts_df = select_id_and_text(
        docs,
        id_column,
        text_column,
        extract_host(F.col(address_column)).alias("host"),
        declared_index.alias("declared"),
    )

    scratch = ScratchDir(docs.sparkSession, "languages")
    text_score_columns = _make_indexed_names("text", labels)
    evidence_schema = ", ".join(
        ["has_letters boolean", *(f"{name} double" for name in text_score_columns)]
    )
    votes = [
        F.when(F.col("has_letters"), F.exp(name)).otherwise(0.0)
        for name in text_score_columns
    ]
    evidence_df = scratch.hold(map_texts(texts_df, model.evidence, evidence_schema))
    evidence_df = evidence_df.withColumns(
        dict(zip(_make_indexed_names("vote", labels), votes, strict=True))
    )

    corpus_prior, declaration_scores = _compute_corpus_statistics(
        evidence_df, labels, smoothing
    )
    joined_df = lookup_large(
        evidence_df,
        scratch.hold(_aggregate_votes_by_level(evidence_df, labels)),
        "host",
        "left",
        text_score_columns,
    )
    markup_scores = F.get(
        F.lit(declaration_scores.tolist()),
        F.coalesce("declared", F.lit(len(labels) - 1)).cast("int"),
    )
    log_likelihood = F.zip_with(
        F.array(*text_score_columns),
        markup_scores,
        lambda text_score, markup_score: text_score + markup_score,
    )
    prior = _compute_host_prior(corpus_prior, labels, smoothing)
    scored_df = joined_df.withColumn(
        "scores",
        F.zip_with(
            log_likelihood, prior, lambda score, probability: score + F.log(probability)
        ),
    )

    def predict_language(scores: Column) -> Column:
        best_position = F.array_position(scores, F.array_max(scores)).cast("int")
        return F.when(
            F.col("has_letters"), F.element_at(F.lit(labels), best_position)
        ).otherwise(UNDETERMINED)

    posterior = F.exp(F.array_max("scores")) / _array_sum(
        F.transform("scores", lambda score: F.exp(score))
    )
    confidence = F.when(F.col("has_letters"), posterior)
    return scored_df.withColumns(
        {"language": predict_language(F.col("scores")), "confidence": confidence}
    ).select(
        F.col("id").alias(id_column),
        "language",
        "confidence",
        (
            (F.col("language") != UNDETERMINED)
            & (F.col("confidence") >= min_confidence)
        ).alias("kept"),
        predict_language(F.array(*text_score_columns)).alias("text_language"),
        "host",
    )


def _make_indexed_names(prefix: str, labels: Sequence[str]) -> list[str]:
    return [f"{prefix}_{index}" for index in range(len(labels))]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _compute_corpus_statistics(
    evidence_df: DataFrame, labels: Sequence[str], smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus prior and the log P(declaration | language) matrix, whose last row is for no declaration."""
    num_languages = len(labels) - 1
    votes = np.zeros((len(labels), len(labels)))
    for declared_index, *totals in (
        evidence_df.groupBy("declared")
        .sum(*_make_indexed_names("vote", labels))
        .collect()
    ):
        votes[num_languages if declared_index is None else declared_index] = totals
    declaration_prior = _DECLARATION_RELIABILITY * np.eye(
        num_languages, len(labels)
    ) + (1 - _DECLARATION_RELIABILITY) / max(num_languages, 1)
    smoothed_counts = votes[:num_languages] + smoothing * declaration_prior
    scores = np.vstack(
        [np.log(smoothed_counts / smoothed_counts.sum(axis=0)), np.zeros(len(labels))]
    )
    return (votes.sum(axis=0) + 1) / (votes.sum() + len(labels)), scores


def _aggregate_votes_by_level(
    evidence_df: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return one row per host, with vote totals for the host, its domain and its TLD."""

    def sum_votes(input_prefix: str, output_prefix: str) -> list[Column]:
        return [
            F.sum(f"{input_prefix}_{index}").alias(f"{output_prefix}_{index}")
            for index in range(len(labels))
        ]

    host = F.col("host")
    hosts_df = (
        evidence_df.filter(host.isNotNull())
        .groupBy(host)
        .agg(*sum_votes("vote", "host"))
    )
    hosts_df = hosts_df.withColumns(
        {
            "domain": extract_domain(host),
            "suffix": F.coalesce(extract_tld(host), F.lit("")),
        }
    )
    for level in ("domain", "suffix"):
        hosts_df = with_group_totals(
            hosts_df, [level], "host", *sum_votes("host", level)
        )
    return hosts_df


def _compute_host_prior(
    corpus_prior: np.ndarray, labels: Sequence[str], smoothing: float
) -> Column:
    """Compute the leave-one-out hierarchical prior. Each level excludes its child's votes to avoid double counting."""
    odds = [
        F.when(
            F.col("suffix").isin(*TLDS_BY_LANGUAGE.get(label, ())), _TLD_PRIOR_ODDS
        ).otherwise(1.0)
        for label in labels
    ]
    prior = _normalize_weights(
        F.array(
            *(
                factor * probability
                for factor, probability in zip(odds, corpus_prior.tolist(), strict=True)
            )
        )
    )
    for level, child_level in zip(
        _HOST_LEVELS, (*_HOST_LEVELS[1:], "vote"), strict=True
    ):
        column_pairs = zip(
            _make_indexed_names(level, labels),
            _make_indexed_names(child_level, labels),
            strict=True,
        )
        votes = F.array(
            *(
                F.greatest(F.col(level_column) - F.col(child_column), F.lit(0.0))
                for level_column, child_column in column_pairs
            )
        )
        prior = _normalize_weights(
            F.zip_with(
                votes,
                prior,
                lambda count, parent_prior: count + smoothing * parent_prior,
            )
        )
    return prior


def _normalize_weights(weights: Column) -> Column:
    return let(
        weights,
        lambda values: let(
            _array_sum(values),
            lambda total: F.transform(values, lambda value: value / total),
        ),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte, and each text's offsets into those hashes."""
    data, offsets = pack_texts(texts, b" ", b" ")
    letters = _LETTER_LOOKUP.take(data)
    starts = np.flatnonzero(letters[1:] != 0)
    hashes = (read_uints_at(letters, starts, 4) & 0xFFFFFF) * np.uint32(
        0x9E3779B1
    ) >> 32 - _TRIGRAM_BITS
    return hashes.astype(np.intp), np.searchsorted(starts, offsets)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_TRIGRAM_BUCKETS, np.int64))
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in slice_by_bytes(texts):
                counts_by_language[label.as_py()] += np.bincount(
                    _hash_trigrams(texts[chunk])[0], minlength=_NUM_TRIGRAM_BUCKETS
                )
    for language, counts in counts_by_language.items():
        trigrams = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.repeat(language, len(trigrams)), trigrams, counts[trigrams]],
            ["language", "trigram", "uses"],
        )
