"""Score documents by masked pseudo-likelihood: the probability of each word given its left and right context.

The model is trained on every word of the corpus. The vocabulary is built from exact counts. The network is
then trained by local gradient descent with parameter averaging: each task starts from the same parameters and
trains on its own documents, and Spark averages the updates, weighted by word count.

The network predicts a word's class, or cell. The most frequent words each have a dedicated cell, and less
frequent ones share a cell in proportion to their counts. Tasks hold the counts of a bounded vocabulary.
Out-of-vocabulary (OOV) words share the last cell: *rare* words use their exact counts, stored in a table that
grows with the corpus, while singletons and unseen words use a byte-bigram spelling model. Every word therefore
has its own probability, and gibberish is always penalized.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.ragged import lengths_to_offsets, concat_ranges, segment_sums
from labtally.llm.texts import (
    Words,
    select_id_and_text,
    tokenize_lowercase,
    map_batches,
    map_texts,
    slice_by_bytes,
)
from labtally.llm.window_network import NUM_CELLS, WindowNetwork
from labtally.operators.joins import lookup_large
from labtally.sources.scratch import ScratchDir

_NUM_DEDICATED_CELLS = NUM_CELLS // 2
_SPELLING_FALLBACK_CELL = NUM_CELLS - 1
_PADDING_ID = 0
_END_OF_WORD = ord(" ")
_NUM_BYTE_PAIRS = 256 * 256
_SUMS_PER_ROW = 32
_SCORING_BATCH_SIZE = 2048
_SCORE_SCHEMA = "n_tokens long, log_likelihood double, spelled array<struct<word:long,log_credit:double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``vocabulary_size`` limits the word counts held by each task; the rest are looked up with a join. Each epoch
    splits the documents into ``phases`` and averages the tasks' parameters after each phase, so every
    document is used once per epoch.
    """

    network: WindowNetwork = WindowNetwork()
    vocabulary_size: int = 1 << 18
    epochs: int = 1
    phases: int = 3
    batch_words: int = 2048
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Hashes and counts of the most frequent words, in descending order of frequency.

    ``counts`` has an extra final entry reserved for the spelling model: the number of singletons plus one.
    ``rare_uses`` is the total count of OOV words seen more than once.
    """

    hashes: pd.Index
    counts: np.ndarray
    rare_uses: int

    @cached_property
    def cells(self) -> np.ndarray:
        """The cell index of each entry in ``counts``."""
        ranks = np.arange(len(self.hashes))
        shared_cells = _NUM_DEDICATED_CELLS + (ranks - _NUM_DEDICATED_CELLS) * (
            _SPELLING_FALLBACK_CELL - _NUM_DEDICATED_CELLS
        ) // max(len(ranks) - _NUM_DEDICATED_CELLS, 1)
        return np.append(
            np.where(ranks < _NUM_DEDICATED_CELLS, ranks, shared_cells),
            _SPELLING_FALLBACK_CELL,
        ).astype(np.int16)

    @cached_property
    def cell_counts(self) -> np.ndarray:
        """The total corpus word count of each cell."""
        return np.bincount(
            np.append(self.cells, _SPELLING_FALLBACK_CELL),
            np.append(self.counts, self.rare_uses),
            NUM_CELLS,
        )

    @cached_property
    def log_shares(self) -> np.ndarray:
        """The log-probability of each entry in ``counts`` within its cell."""
        return np.log(self.counts / self.cell_counts[self.cells])

    def ranks(self, words: Words) -> np.ndarray:
        """Return each word's index into ``counts``, or -1 (the final entry) for OOV words."""
        return self.hashes.get_indexer(words.hashes.view(np.int64))


@dataclass(frozen=True, eq=False)
class Predictor:
    """The model state held by each task. Its size depends on :class:`TrainingConfig`, not on the corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray
    pair_counts: np.ndarray

    @cached_property
    def spelling_scores(self) -> np.ndarray:
        """For each byte pair, the log-probability of the second byte given the first in an OOV word."""
        counts = self.pair_counts.reshape(256, 256) + 0.1
        return np.log(counts / counts.sum(axis=1, keepdims=True)).ravel()

    def word_scores(self, words: Words) -> np.ndarray:
        """Return each word's log-probability given its context. Rare words use the spelling model, not their counts."""
        ranks = self.vocabulary.ranks(words)
        scores = self.vocabulary.log_shares[ranks]
        for batch, contexts, cells in self.examples(
            words, ranks, np.arange(len(ranks)), _SCORING_BATCH_SIZE
        ):
            scores[batch] += self.network.log_probabilities(
                self.parameters, contexts, cells
            )
        scores[ranks < 0] += self._spelled(words, ranks < 0)
        return scores

    def spelled_words(self, words: Words) -> pa.ListArray:
        """Return each text's OOV words with their log pseudo-counts under the spelling model."""
        is_oov = self.vocabulary.ranks(words) < 0
        log_pseudo_counts = np.log(self.vocabulary.counts[-1]) + self._spelled(
            words, is_oov
        )
        entries = pa.StructArray.from_arrays(
            [words.hashes[is_oov].view(np.int64), log_pseudo_counts],
            ["word", "log_credit"],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_oov)[words.bounds], entries
        )

    def examples(
        self, words: Words, ranks: np.ndarray, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple]:
        """Yield batches of word indices, taken in ``order``, with their contexts and target cells.

        Frequent words have dedicated embeddings, and other words are hashed into the remaining ones. Texts are
        padded at both ends so that context windows never cross document boundaries.
        """
        window = self.network.window
        num_dedicated = self.network.inputs // 2
        hashed_ids = num_dedicated + ((words.hashes >> 32) * num_dedicated >> 32).view(
            np.int64
        )
        positions = concat_ranges(
            words.bounds[:-1] + window * np.arange(1, len(words.bounds)),
            np.diff(words.bounds),
        )
        input_ids = np.full(len(ranks) + window * len(words.bounds), _PADDING_ID)
        input_ids[positions] = np.where(
            (ranks >= 0) & (ranks < num_dedicated - 1), ranks + 1, hashed_ids
        )
        context_offsets = np.r_[-window:0, 1 : window + 1][:, None]
        cells = self.vocabulary.cells[ranks]
        for start in range(0, len(order), batch_size):
            batch = order[start : start + batch_size]
            batch = batch[np.argsort(cells[batch], kind="stable")]
            yield batch, input_ids[positions[batch] + context_offsets].T, cells[batch]

    def _spelled(self, words: Words, mask: np.ndarray) -> np.ndarray:
        pairs, offsets = _extract_byte_pairs(words, mask)
        return segment_sums(self.spelling_scores.take(pairs), offsets)


@dataclass(frozen=True, eq=False)
class MaskedModel:
    """A fitted model. ``rare_words``, in shared storage, has each rare word's hash (``word``) and count (``uses``)."""

    predictor: Predictor
    rare_words: DataFrame


def fit_masked_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text_column: str = "text",
) -> MaskedModel:
    """Train a masked language model on every word of every text, with ASCII letters lowercased.

    Texts that are null or have no words are ignored, and duplicate rows count each time. If the corpus has no
    words, the model falls back to a uniform distribution over bytes. Task retries are deterministic, but
    partitioning the input differently gives a slightly different model.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    vocabulary, rare_words = _count_words(texts, config.vocabulary_size)
    parameters = config.network.initial(vocabulary.cell_counts, config.seed)
    predictor = Predictor(
        vocabulary, config.network, parameters, np.zeros(_NUM_BYTE_PAIRS)
    )
    for epoch in range(config.epochs):
        assigned_phase = F.pmod(F.xxhash64("text", F.lit(epoch)), F.lit(config.phases))
        for phase in range(config.phases):
            predictor = _run_training_phase(
                predictor, texts.where(assigned_phase == phase), config
            )
    return MaskedModel(predictor, rare_words)


def score_pseudo_likelihood(
    docs: DataFrame,
    model: MaskedModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``.

    ``log_likelihood`` is the sum, over the full text, of each word's natural log-probability when masked.
    The perplexity is ``exp(-log_likelihood / n_tokens)``; lower means more similar to the training corpus.
    A text that is null or has no words has 0 tokens, a log-likelihood of 0 and a null perplexity. Rows are
    scored independently, so null and duplicate ids pass through and empty input returns no rows. Other
    columns are ignored. Texts are never shuffled, and there is no shuffle at all if the model has no rare words.
    """
    predictor = model.predictor

    def score_batch(texts: pa.Array) -> list:
        words = tokenize_lowercase(texts)
        return [
            np.diff(words.bounds),
            segment_sums(predictor.word_scores(words), words.bounds),
            predictor.spelled_words(words),
        ]

    scores = map_texts(
        select_id_and_text(docs, id_column, text_column), score_batch, _SCORE_SCHEMA
    )
    if predictor.vocabulary.rare_uses:
        scores = _with_rare_counts(scores, model.rare_words)
    perplexity = F.exp(-F.try_divide("log_likelihood", "n_tokens")).alias(
        "pseudo_perplexity"
    )
    return scores.select(
        F.col("id").alias(id_column), "n_tokens", "log_likelihood", perplexity
    )


def _with_rare_counts(scores: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Adjust the log-likelihoods by adding each rare word's corpus count to its spelling-model pseudo-count."""
    keyed_scores = ScratchDir(scores.sparkSession, "scores").hold(
        scores.withColumn("row", F.monotonically_increasing_id())
    )
    matched_words = lookup_large(
        keyed_scores.select("row", F.inline("spelled")),
        rare_words,
        "word",
        "inner",
        ["row"],
    )
    log_odds = F.log("uses") - F.col("log_credit")
    gain = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    gains = matched_words.groupBy("row").agg(F.sum(gain).alias("gain"))
    scores_with_gains = keyed_scores.drop("spelled").join(
        gains.hint("merge"), "row", "left"
    )
    return scores_with_gains.withColumn(
        "log_likelihood", F.col("log_likelihood") + F.zeroifnull("gain")
    )


def _count_words(texts: DataFrame, vocab_size: int) -> tuple[Vocabulary, DataFrame]:
    """Split the words seen at least twice into a vocabulary and a rare-word table. Ties at the cutoff are rare."""

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                tokenize_lowercase(batch["text"][chunk]).hashes.view(np.int64)
                for chunk in slice_by_bytes(batch["text"])
            ]
            yield pa.record_batch(
                pc.value_counts(pa.chunked_array(hashes, pa.int64())).flatten(),
                ["word", "uses"],
            )

    with ScratchDir(texts.sparkSession, "word-counts") as scratch:
        partial_counts = map_batches(texts, count_per_batch, "word long, uses long")
        counts = scratch.hold(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        histogram = (
            counts.where(F.col("uses") > 1)
            .groupBy("uses")
            .count()
            .orderBy(F.desc("uses"))
            .limit(vocab_size)
            .toArrow()
        )
        top_frequencies = histogram["uses"].to_numpy()[
            np.cumsum(histogram["count"].to_numpy()) <= vocab_size
        ]
        in_vocab = (
            F.col("uses") >= int(top_frequencies.min())
            if len(top_frequencies)
            else F.lit(False)
        )
        is_rare = ~in_vocab & (F.col("uses") > 1)
        num_singletons, rare_total = counts.agg(
            F.count_if(F.col("uses") == 1), F.sum(F.when(is_rare, F.col("uses")))
        ).first()
        vocab_table = (
            counts.where(in_vocab)
            .toArrow()
            .sort_by([("uses", "descending"), ("word", "ascending")])
        )
        rare_words = ScratchDir(texts.sparkSession, "rare-words").hold(
            counts.where(is_rare)
        )
    vocab_counts = np.append(vocab_table["uses"].to_numpy(), num_singletons + 1)
    return (
        Vocabulary(
            pd.Index(vocab_table["word"].to_numpy()), vocab_counts, rare_total or 0
        ),
        rare_words,
    )


def _run_training_phase(
    model: Predictor, texts: DataFrame, config: TrainingConfig
) -> Predictor:
    """Run AdaGrad on each partition and return the model with the averaged updates applied."""
    sum_columns = [f"sum_{index}" for index in range(_SUMS_PER_ROW)]

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = model.parameters.copy()
        squared_grad_sum = np.ones_like(model.parameters)
        num_words = 0
        pair_counts = np.zeros(_NUM_BYTE_PAIRS)
        rng = np.random.default_rng(config.seed)
        for words in (
            tokenize_lowercase(batch["text"][chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        ):
            ranks = model.vocabulary.ranks(words)
            num_words += len(ranks)
            pair_counts += np.bincount(
                _extract_byte_pairs(words, ranks < 0)[0], minlength=_NUM_BYTE_PAIRS
            )
            order = rng.permutation(len(ranks))
            for _, contexts, cells in model.examples(
                words, ranks, order, config.batch_words
            ):
                gradient = model.network.gradient(parameters, contexts, cells)
                squared_grad_sum += gradient * gradient
                gradient /= np.sqrt(squared_grad_sum)
                gradient *= config.learning_rate
                parameters -= gradient
        if num_words:
            packed_update = np.concatenate(
                [
                    [num_words],
                    pair_counts,
                    float(num_words) * (parameters - model.parameters),
                ]
            )
            table = np.pad(
                packed_update, (0, -len(packed_update) % _SUMS_PER_ROW)
            ).reshape(_SUMS_PER_ROW, -1)
            yield pa.record_batch(
                [np.arange(table.shape[1]), *table], ["place", *sum_columns]
            )

    updates = map_batches(
        texts,
        train_partition,
        ", ".join(["place long", *(f"{name} double" for name in sum_columns)]),
    )
    table = (
        updates.groupBy("place")
        .sum(*sum_columns)
        .toArrow()
        .sort_by("place")
        .drop_columns("place")
    )
    if not len(table):
        return model
    packed_update = np.concatenate([column.to_numpy() for column in table.columns])
    (num_words,), pair_counts, weighted_deltas = np.split(
        packed_update, [1, 1 + _NUM_BYTE_PAIRS]
    )
    parameters = model.parameters + (
        weighted_deltas[: len(model.parameters)] / num_words
    ).astype(np.float32)
    return replace(
        model, parameters=parameters, pair_counts=model.pair_counts + pair_counts
    )


def _extract_byte_pairs(
    words: Words, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte pairs of the selected words, with boundary markers at both ends, and per-word offsets."""
    lengths = words.lengths[mask] + 1
    word_bytes = words.data[concat_ranges(words.starts[mask], lengths)]
    offsets = lengths_to_offsets(lengths)
    word_bytes[offsets[1:] - 1] = _END_OF_WORD
    return np.roll(word_bytes, 1).astype(np.intp) << 8 | word_bytes, offsets
