"""Tests that the masked model is normalized, uses bidirectional context and scores in-distribution text higher."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from labtally.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_pseudo_likelihood,
)
from labtally.llm.queries import document_likelihoods, read_table
from labtally.llm.texts import tokenize_lowercase
from labtally.llm.window_network import NUM_CELLS, WindowNetwork
from tests.llm.corpus import documents, edge_case_rows, prose, split_on_whitespace
from tests.results import get_physical_plan

SMALL_NETWORK = WindowNetwork(window=2, inputs=8, width=3, hidden=5)


def paired(seed: int) -> str:
    """Generate word pairs such as "left3 right3", where each word is predictable only from the other in its pair."""
    return " ".join(
        f"left{pair_id} right{pair_id}"
        for pair_id in Random(seed).choices(range(20), k=50)
    )


def predict_word_scores(model, *texts: str) -> np.ndarray:
    return model.predictor.word_scores(tokenize_lowercase(pa.array(texts)))


@pytest.fixture(scope="module")
def model(table):
    return fit_masked_model(
        table([paired(seed) for seed in range(600)]), TrainingConfig(batch_words=128)
    )


@pytest.fixture
def parameters() -> np.ndarray:
    initial_parameters = SMALL_NETWORK.initial(np.ones(NUM_CELLS), seed=0)
    return initial_parameters + np.random.default_rng(0).normal(
        0, 0.5, len(initial_parameters)
    )


def test_cell_probabilities_sum_to_one(parameters):
    contexts = np.tile([1, 5, 0, 2], (NUM_CELLS, 1))

    assert np.exp(
        SMALL_NETWORK.log_probabilities(parameters, contexts, np.arange(NUM_CELLS))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(parameters):
    rng = np.random.default_rng(1)
    examples = rng.integers(SMALL_NETWORK.inputs, size=(90, 4)), np.sort(
        rng.integers(NUM_CELLS, size=90)
    )

    gradient = SMALL_NETWORK.gradient(parameters, *examples)

    for index in [*range(100), *rng.integers(len(parameters), size=200)]:
        step = 1e-5 * (np.arange(len(parameters)) == index)
        logp_minus, logp_plus = (
            SMALL_NETWORK.log_probabilities(parameters + delta, *examples).sum()
            for delta in (-step, step)
        )
        assert gradient[index] == pytest.approx(
            (logp_minus - logp_plus) / 2e-5, abs=1e-5
        )


def test_predicts_held_out_words_from_left_and_right_context(model):
    scores = predict_word_scores(model, *map(paired, range(1000, 1010)))

    assert np.exp(scores[::2]).mean() > 0.9 and np.exp(scores[1::2]).mean() > 0.9


def test_target_word_is_masked_during_prediction(model):
    candidates = [
        f"{side}{pair_id}" for side in ("left", "right") for pair_id in range(20)
    ]

    probabilities = np.exp(
        predict_word_scores(
            model, *(f"right1 left7 {word} left2 right2" for word in candidates)
        )[2::5]
    )

    assert candidates[probabilities.argmax()] == "right7"
    assert probabilities.sum() == pytest.approx(1, abs=1e-3)


def test_document_score_sums_word_scores_independently_of_adjacent_rows(table, model):
    words = paired(2000).split()
    texts = [
        " ".join(words),
        " ".join(Random(0).sample(words, len(words))),
        "zq " * len(words),
    ]

    scored = score_pseudo_likelihood(table(texts), model)

    rows = sorted(scored.collect())
    assert [row.log_likelihood for row in rows] == pytest.approx(
        [predict_word_scores(model, text).sum() for text in texts], 1e-4
    )
    assert (
        rows[0].pseudo_perplexity
        < 1.2
        < 40
        < rows[1].pseudo_perplexity
        < rows[2].pseudo_perplexity
    )
    assert "Exchange" not in get_physical_plan(scored)


def test_counts_are_exact_and_words_tied_at_vocabulary_limit_are_rare(table):
    docs = table(["a A a b b\tb c", "a c d d once"])

    model = fit_masked_model(docs, TrainingConfig(vocabulary_size=3, epochs=0))

    assert model.predictor.vocabulary.counts.tolist() == [4, 3, 1 + 1]
    assert [row.uses for row in model.rare_words.collect()] == [2, 2]


@pytest.mark.parametrize("vocabulary_size", [1, 40, 10_000])
def test_untrained_model_matches_unigram_frequencies_regardless_of_vocabulary_size(
    without_broadcasts, vocabulary_size
):
    lexicon = split_on_whitespace(prose(0, 300))
    texts = [
        " ".join(Random(seed).choices(lexicon, range(300, 0, -1), k=100))
        for seed in range(30)
    ] * 2
    counts = Counter(word for text in texts for word in split_on_whitespace(text))
    docs = documents(
        without_broadcasts,
        [{"doc_id": i % 30, "text": text} for i, text in enumerate(texts)],
    )

    rows = score_pseudo_likelihood(
        docs,
        fit_masked_model(
            docs, TrainingConfig(SMALL_NETWORK, vocabulary_size, epochs=0)
        ),
    ).collect()

    assert len(rows) == len(texts)
    for row in rows:
        expected = sum(
            math.log(counts[word] / (counts.total() + 1))
            for word in split_on_whitespace(texts[row.doc_id])
        )
        assert row.log_likelihood == pytest.approx(expected, rel=0.01)


def test_perplexity_of_high_quality_documents_is_between_repetitive_and_noisy(
    spark, sample
):
    docs = read_table(spark, sample, "documents").join(
        read_table(spark, sample, "labels"), "doc_id"
    )

    scored = document_likelihoods(spark, sample).join(docs, "doc_id").collect()

    high_quality = np.array([[row.pseudo_perplexity] for row in scored if row.quality])
    repetitive = [
        row.pseudo_perplexity
        for row in scored
        if len(set(row.text.split())) < 0.3 * row.n_tokens
    ]
    noisy = [row.pseudo_perplexity for row in scored if "###" in row.text]
    assert (high_quality > repetitive).mean() > 0.7 and (
        high_quality < noisy
    ).mean() > 0.7


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(vocabulary_size=10)],
    ids=["all known", "mostly rare"],
)
def test_scoring_handles_edge_case_rows(odd_documents, training):
    rows = score_pseudo_likelihood(
        odd_documents, fit_masked_model(odd_documents, training)
    ).collect()

    assert Counter(row.n_tokens for row in rows) == Counter(
        len(split_on_whitespace(row["text"])) for row in edge_case_rows()
    )
    for row in rows:
        assert (
            -math.inf < row.log_likelihood < 0 < row.pseudo_perplexity
            if row.n_tokens
            else row[2:] == (0, None)
        )


def test_empty_corpus_falls_back_to_uniform_byte_probabilities(table):
    model = fit_masked_model(table([]))

    assert score_pseudo_likelihood(table([]), model).collect() == []
    assert predict_word_scores(model, "abc") == pytest.approx(
        [-4 * math.log(256)], abs=0.01
    )
