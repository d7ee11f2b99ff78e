"""End-to-end tests for the corpus pipeline. The documents and the password are synthetic."""

from collections import Counter

from corpus_pipeline import COLUMNS, STAGES, keep_known_languages, run
from labtally.llm.unigram import UnigramTokenizer, decode_documents
from labtally.sources.scratch import ScratchDir
from tests.llm.corpus import edge_case_rows, prose
from tests.results import collect_rows


def run_pipeline_stages(spark, docs) -> list:
    results = [docs]
    scratch = ScratchDir(spark, "test")
    for _, stage in STAGES:
        results.append(scratch.hold(stage(spark, results[-1], "")))
    assert all(
        result.dtypes == docs.select(*COLUMNS).dtypes for result in results[1:-1]
    )
    return results


def test_pipeline_filters_deduplicates_and_redacts_while_keeping_clean_documents(
    spark, table, pieces
):
    clean_rows = [
        {
            "doc_id": 200 + i,
            "text": prose(200 + i, 80, language),
            "lang": language,
            "source": language,
        }
        for i, language in enumerate(["en", "de", "fr"] * 10)
    ]
    dirty_rows = [
        {
            "doc_id": 300,
            "text": "Это выдуманный текст на языке, которого модель не знает",
            "lang": None,
        },
        {"doc_id": 301, "text": clean_rows[0]["text"]},
        {"doc_id": 302, "text": f"{clean_rows[0]['text']} and a little more"},
        {"doc_id": 303, "text": f"{prose(303)} password=madeup123"},
    ]

    results = run_pipeline_stages(
        spark, table([*edge_case_rows(), *clean_rows, *dirty_rows])
    )

    raw, filtered, deduplicated, redacted, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )
    assert {0, 1, 2, 4, 300} <= set(raw - filtered) <= {*range(7), 300}
    assert filtered - deduplicated == Counter([100, 101, 301, 302])
    assert redacted == deduplicated
    changed = results[3].exceptAll(results[2])
    assert collect_rows(changed, "text", "n_chars") == [
        (f"{prose(303)} [SECRET]", len(prose(303)) + 9)
    ]
    assert set(mixed) <= set(redacted) and max(mixed.values()) == 2
    assert collect_rows(
        decode_documents(results[5], UnigramTokenizer(pieces))
    ) == collect_rows(results[4], "doc_id", "text")


def test_all_stages_handle_empty_input(spark, table):
    assert run_pipeline_stages(spark, table([]))[-1].collect() == []


def test_language_filter_keeps_all_documents_when_none_are_labelled(spark, table):
    assert (
        keep_known_languages(
            spark, table([{"text": prose(0), "lang": None}]), ""
        ).count()
        == 1
    )


def test_tokenized_sample_output_round_trips(spark, sample_root):
    encoded = run(spark, str(sample_root / "sf0.001")).collect()

    assert len(encoded) > 200 and all(row.round_trip for row in encoded)
