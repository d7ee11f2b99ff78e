"""Entry points that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.html_text import extract_text
from labtally.llm.languages import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from labtally.llm.minhash import MinHash
from labtally.llm.mixing import Corpus, MixPlan, assign_round_robin_weights, plan_mix
from labtally.llm.near_duplicates import near_duplicates
from labtally.llm.neighbours import build_index, nearest_neighbours
from labtally.llm.pieces import PieceVocabulary
from labtally.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from labtally.llm.quality import evaluate_quality
from labtally.llm.secret_scan import SECRET_PATTERNS, find_secrets
from labtally.llm.token_counts import WordPieceCounter, count_tokens
from labtally.llm.unigram import UnigramTokenizer, encode_documents

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
QUERY_ID_MODULUS = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model fitted on all documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, fit_masked_model(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using its source as the host."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``.

    Document labels are used only to train the text model. Documents are classified by their text and
    source, and pages by their text, URL and the language declared in their HTML.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_text_model(docs)
    hint_columns = [
        F.col("url"),
        extract_declared_language(F.col("html")).alias("declared"),
    ]
    pages = extract_text(read_table(spark, data_dir, "pages"), carried=hint_columns)
    page_languages = identify_languages(
        pages,
        model,
        id_column="page_id",
        address_column="url",
        declared_column="declared",
    )
    return identify_languages(docs, model).unionByName(
        page_languages, allowMissingColumns=True
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each one whose id is a multiple of :data:`QUERY_ID_MODULUS`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def document_pieces(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    tokenizer = UnigramTokenizer(PieceVocabulary.load(model_file))
    return encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer, verify=True
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens by greedy WordPiece matching against a SentencePiece vocabulary."""
    counter = WordPieceCounter.of_sentence_pieces(PieceVocabulary.load(model_file))
    return count_tokens(read_table(spark, data_dir, "documents"), counter)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret count per known pattern, a digest of those spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's URL and visible text."""
    return extract_text(read_table(spark, data_dir, "pages"), carried=[F.col("url")])


def mix_allotments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`plan_standard_mix` selects from each document."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).allotments()


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights 5, 2, 1 and at most two epochs per source."""
    return plan_mix(
        Corpus(docs),
        assign_round_robin_weights(docs, MIX_WEIGHTS),
        [MIX_BUDGET],
        most_repeats=2,
    )
