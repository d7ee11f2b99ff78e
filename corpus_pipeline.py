"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. Every stage except the last returns
only the columns of the ``documents`` table. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.languages import fit_text_model, identify_languages
from labtally.llm.near_duplicates import drop_near_duplicates
from labtally.llm.pieces import PieceVocabulary
from labtally.llm.queries import read_table, plan_standard_mix
from labtally.llm.secret_scan import redact_text
from labtally.llm.unigram import UnigramTokenizer, encode_documents
from labtally.operators.joins import not_among
from labtally.sources.scratch import ScratchDir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that a language model trained on the ``lang`` labels can't confidently classify.

    Rows whose text is null or has no letters are dropped. A null id, label or source doesn't exclude a row, and
    duplicates get the same result. If no row has both a label and a letter to train on, all rows are kept.
    """
    docs = docs.select(*COLUMNS)
    model = fit_text_model(docs)
    if not model.languages:
        return docs
    keyed_df = docs.withColumn(
        "row_key", F.struct("doc_id", F.xxhash64("text", "source").alias("content"))
    )
    predictions_df = identify_languages(keyed_df, model, id_column="row_key")
    rejected_df = ScratchDir(spark, "rejected").hold(
        predictions_df.filter(~F.col("kept")).select("row_key")
    )
    return not_among(keyed_df, rejected_df, ["row_key"]).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per group.

    Rows with a null id, null text or no words are kept. Rows with the same id are reduced to one.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed. No rows are dropped."""
    redacted_df = docs.select(*COLUMNS, redact_text(F.col("text")).alias("clean"))
    n_chars = F.when(F.col("clean") != F.col("text"), F.length("clean")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumns({"text": F.col("clean"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source, including null, meets its target weight."""
    return plan_standard_mix(docs.select(*COLUMNS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and verify the decode round trip. Null text yields null ids."""
    return encode_documents(docs, UnigramTokenizer(PieceVocabulary.load()), verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    *intermediate_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDir(spark, "stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        return ScratchDir(spark, "corpus").hold(last_stage(spark, docs, sf_dir))
