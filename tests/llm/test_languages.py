"""Tests for language identification: content for long texts, plus markup and URL priors for short ones."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from labtally.llm import languages
from labtally.llm.languages import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from labtally.llm.queries import corpus_languages, read_table
from tests.llm.corpus import edge_case_rows, prose
from tests.results import collect_by_key, collect_rows

# A word that is equally frequent in all three synthetic languages.
SHARED_WORD = "xylyx"


@pytest.fixture(scope="module")
def model(table):
    def make_training_row(seed: int, language: str) -> dict:
        text = prose(seed, 80, language)
        padding = "q" * (1000 - len(text.replace(" ", "").encode()))
        return {"text": f"{text} {padding} {SHARED_WORD}", "lang": language}

    return fit_text_model(
        table(
            [
                make_training_row(seed, lang)
                for lang in ("de", "en", "fr")
                for seed in range(30)
            ]
        )
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    def make_site_rows(
        host: str, language: str, num_pages: int = 40, declared: str | None = None
    ) -> list[tuple]:
        return [
            (f"{host}{i}", prose(100 + i, 30, language), host, declared or language)
            for i in range(num_pages)
        ]

    rows = [
        *make_site_rows("a.plain.example", "en", 80),
        *make_site_rows("b.mixed.example", "de"),
        *make_site_rows("c.mixed.example", "fr"),
        *make_site_rows("d.german.example", "de"),
        *make_site_rows("e.template.example", "fr", declared="en"),
        ("host", SHARED_WORD, "https://c.mixed.example/page", None),
        ("domain", SHARED_WORD, "https://new.german.example/", None),
        ("suffix", SHARED_WORD, "http://unseen.fr", None),
        ("markup", SHARED_WORD, None, "DE-at"),
        ("default markup", SHARED_WORD, "c.mixed.example", "en"),
        ("nothing", SHARED_WORD, None, "tlh"),
        ("text", prose(7, 60, "fr"), "http://unseen.de", "de"),
        (
            "foreign",
            "Это выдуманный текст на другом языке, которого модель не знает",
            "a.plain.example",
            "en",
        ),
    ]
    pages = spark.createDataFrame(
        rows, "doc_id string, text string, url string, tag string"
    ).coalesce(2)
    return collect_by_key(
        identify_languages(pages, model, address_column="url", declared_column="tag"),
        "doc_id",
    )


@pytest.mark.parametrize(
    "decided_by, language", [("markup", "de"), ("default markup", "fr"), ("text", "fr")]
)
def test_uses_declared_language_unless_host_or_text_contradicts_it(
    verdicts, decided_by, language
):
    assert verdicts[decided_by].language == language
    assert verdicts[decided_by].confidence > 0.8


@pytest.mark.parametrize(
    "decided_by, language, prior",
    [
        ("host", "fr", (40.33 + 10 * 0.05) / 51),
        ("domain", "de", (40 + 10 * 0.2) / 50),
        ("suffix", "fr", 20 / 22),
    ],
)
def test_ambiguous_text_uses_most_specific_smoothed_prior(
    verdicts, decided_by, language, prior
):
    assert verdicts[decided_by].language == language
    assert verdicts[decided_by].confidence == pytest.approx(prior, abs=0.02)


def test_rejects_low_confidence_and_unknown_language_texts(verdicts):
    assert verdicts["nothing"].confidence < 0.7 and not verdicts["nothing"].kept
    assert verdicts["foreign"].language == "und" and not verdicts["foreign"].kept


def test_accuracy_on_held_out_sample_documents(without_broadcasts, sample):
    docs = read_table(without_broadcasts, sample, "documents")
    train = docs.filter("doc_id % 2 = 0")
    held_out = docs.filter("doc_id % 2 = 1")

    predictions = identify_languages(
        held_out, fit_text_model(train, examples_per_language=40)
    ).join(docs, "doc_id")

    accuracy, retention_rate = predictions.selectExpr(
        "avg(int(language = lang))", "avg(int(kept))"
    ).first()
    assert accuracy > 0.98 and retention_rate > 0.98


def test_returns_one_prediction_per_document_and_page(spark, sample):
    pages = read_table(spark, sample, "pages").withColumn(
        "declared", extract_declared_language(F.col("html"))
    )

    predictions = corpus_languages(spark, sample)

    assert predictions.select(F.count("doc_id"), F.count("page_id")).first() == (
        1000,
        pages.count(),
    )
    assert (
        predictions.join(pages, "page_id")
        .selectExpr("avg(int(language = declared))")
        .first()[0]
        > 0.9
    )


def test_extracts_declared_language_from_html(spark):
    expected = {
        '<!doctype html><HTML class="x" LANG="pt-BR">': "pt",
        "<html xml:lang = 'de'><p lang=fr>": "de",
        '<html><meta content="es, en" http-equiv="Content-Language">': "es",
        '<html data-lang="it" lang="english"><p lang="fr">': None,
        None: None,
    }

    actual = spark.createDataFrame(zip(expected), "html string").select(
        "html", extract_declared_language(F.col("html"))
    )

    assert dict(actual.collect()) == expected


def test_identify_languages_handles_edge_case_rows(odd_documents, model):
    predictions = identify_languages(odd_documents, model)

    assert Counter(row.doc_id for row in predictions.collect()) == Counter(
        row.get("doc_id", i) for i, row in enumerate(edge_case_rows())
    )
    non_alphabetic = predictions.filter("doc_id IN (0, 1, 2, 4)")
    assert (
        collect_rows(non_alphabetic, "language", "confidence", "kept")
        == [("und", None, False)] * 4
    )
    assert predictions.filter("(doc_id > 6 OR doc_id IS NULL) AND NOT kept").isEmpty()


def test_language_is_undetermined_without_training_labels(table):
    unlabelled = table(
        [{"text": prose(0), "lang": None}, {"text": "123", "lang": "en"}]
    )

    assert (
        collect_rows(
            identify_languages(unlabelled, fit_text_model(unlabelled)), "language"
        )
        == [("und",)] * 2
    )
    assert identify_languages(table([]), fit_text_model(table([]))).collect() == []


def test_rejects_high_cardinality_label_column(table, monkeypatch):
    monkeypatch.setattr(languages, "MOST_LANGUAGES", 2)

    with pytest.raises(ValueError, match="isn't a language label"):
        fit_text_model(table(["a", "b", "c"]), label_column="text")
