"""Approximate nearest neighbour search using multi-index hashing, reranked on the original vectors.

Each vector is quantized to a binary code and sharded by a hash of its id, so duplicate vectors can't skew
a shard. Queries are split into blocks. For each (block, shard) pair, a task indexes the codes' substrings,
retrieves every code within a Hamming radius of each query, and returns the nearest by exact distance.

The radius is calibrated against all rows, so it shrinks as the table gets denser. Only queries with too few
results across all shards are retried with a larger radius.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.binary_codes import CODE_BITS, NUM_SUBSTRINGS, MultiIndex, Quantizer
from labtally.sources.scratch import ScratchDir

_MIN_SHARDS = 8


@dataclass(frozen=True)
class VectorIndex:
    """Sharded index. ``rows``, in shared storage, has each valid vector's ``id``, ``vector``, ``code`` and ``shard``."""

    rows: DataFrame
    quantizer: Quantizer
    radius: int
    shards: int
    block_rows: int


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 10,
    recall: float = 0.97,
    sample_rows: int = 4096,
    calibration_queries: int = 256,
    block_values: int = 1 << 22,
    seed: int = 0,
) -> VectorIndex:
    """Build an index by encoding every vector with a rotation fitted on at most ``sample_rows`` distinct vectors.

    Up to ``calibration_queries`` of the sampled vectors are compared with every row to find the smallest radius
    that reaches the target ``recall`` on their ``k`` exact neighbours. Each shard and each query block holds up
    to about ``block_values`` vector elements.

    A vector is skipped if it is null, empty or all zeros, contains a null or non-finite element, has no
    integer id, or doesn't have the most common dimension. Empty input returns an empty index, and other
    columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dim)

    sample_hash = F.xxhash64("id", F.lit(seed))
    downsampled = valid_vectors.filter(
        F.pmod(sample_hash, F.lit(max(num_vectors // (2 * sample_rows), 1))) == 0
    )
    sample_table = (
        downsampled.orderBy(sample_hash, "vector").limit(sample_rows).toArrow()
    )
    sample, unique_indices = np.unique(
        _to_matrix(sample_table, dim), axis=0, return_index=True
    )
    queries = sample_table.take(np.sort(unique_indices)[:calibration_queries])
    quantizer = Quantizer.fit(sample if len(sample) else np.zeros((1, dim)), seed)

    block_rows = max(block_values // dim, 1)
    num_shards = max(math.ceil(num_vectors / block_rows), _MIN_SHARDS)
    sharded = _encode_vectors(valid_vectors, quantizer).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    index_rows = ScratchDir(vectors.sparkSession, "vectors").hold(sharded)
    return VectorIndex(
        index_rows,
        quantizer,
        _calibrate_radius(index_rows, queries, quantizer, k, recall),
        num_shards,
        block_rows,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, the neighbour's id and ``score``.

    The score is the Euclidean distance in double precision, with ties broken by the smaller id. Rows with the
    query's own id are excluded. The radius is expanded for queries with fewer than ``k`` candidates, so a query
    returns fewer only if the index has fewer. Queries that aren't valid for the index return no rows. Duplicate
    ids, in the queries or the index, count once with their smallest distance.
    """
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column).filter(
        F.size("vector") == len(index.quantizer.centre)
    )
    initial_hits = _search_shards(index, valid_queries, k, [index.radius])
    complete_hits = initial_hits.withColumn(
        "hits", F.count("*").over(Window.partitionBy("query_id"))
    ).filter(F.col("hits") == k)
    neighbours = ScratchDir(queries.sparkSession, "neighbours").hold(
        complete_hits.drop("hits")
    )
    if not (
        retry_queries := valid_queries.join(
            neighbours.select(F.col("query_id").alias("id")), "id", "left_anti"
        )
    ).isEmpty():
        neighbours = neighbours.unionByName(
            _search_shards(
                index,
                retry_queries,
                k,
                range(index.radius, CODE_BITS + NUM_SUBSTRINGS, NUM_SUBSTRINGS),
            )
        )
    return neighbours.select("query_id", "rank", F.col("id").alias(id_column), "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 10, **columns: str
) -> float:
    """Return recall@k against an exact search, counting distance ties as hits, or 1 if there are no neighbours."""
    approximate = nearest_neighbours(index, queries, k, **columns)
    exact = nearest_neighbours(replace(index, radius=CODE_BITS), queries, k, **columns)
    max_distances = exact.groupBy("query_id").agg(F.max("score").alias("reach"))
    is_hit = (F.col("score") <= F.col("reach")).cast("double")
    return (
        approximate.join(max_distances, "query_id")
        .agg(F.coalesce(F.avg(is_hit), F.lit(1.0)))
        .first()[0]
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dim)
    )


def _encode_vectors(df: DataFrame, quantizer: Quantizer) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = quantizer.codes(_to_matrix(pa.table(batch), len(quantizer.centre)))
            yield batch.append_column("code", pa.array(codes.view(np.int64)))

    return df.mapInArrow(encode, df.withColumn("code", F.lit(None).cast("long")).schema)


def _euclidean_distances(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - vector).sum(axis=1))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _calibrate_radius(
    index_rows: DataFrame,
    queries: pa.Table,
    quantizer: Quantizer,
    k: int,
    recall: float,
) -> int:
    """Find the queries' exact neighbours in one scan and return the ``recall`` quantile of their Hamming distances."""
    query_ids = queries["id"].to_numpy()
    query_vectors = _to_matrix(queries, len(quantizer.centre))
    query_codes = quantizer.codes(query_vectors)
    centred_queries = query_vectors - quantizer.centre

    def find_top_k_per_batch(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            codes = batch["code"].to_numpy().view(np.uint64)
            centred_vectors = (
                _to_matrix(pa.table(batch), len(quantizer.centre)) - quantizer.centre
            )
            # Squared distances, omitting the query's squared norm because it is the same for every row.
            scores = (
                np.square(centred_vectors).sum(axis=1)
                - 2 * centred_queries @ centred_vectors.T
            )
            scores[query_ids[:, None] == ids] = math.inf
            top_k = np.argpartition(scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            query_indices = np.indices(top_k.shape)[0].ravel()
            row_indices = top_k.ravel()
            differing_bits = np.bitwise_count(
                query_codes[query_indices] ^ codes[row_indices]
            ).astype(np.int32)
            yield pa.record_batch(
                [
                    query_indices,
                    ids[row_indices],
                    scores[query_indices, row_indices],
                    differing_bits,
                ],
                ["query_id", "id", "score", "bits"],
            )

    hits = index_rows.mapInArrow(
        find_top_k_per_batch, "query_id long, id long, score double, bits int"
    )
    hamming_distances = (
        _select_top_k(hits.filter(F.col("score") < math.inf), k)
        .select("bits")
        .toArrow()["bits"]
        .to_numpy()
    )
    return (
        int(np.quantile(hamming_distances, recall, method="higher"))
        if len(query_ids) > k and len(hamming_distances)
        else CODE_BITS
    )


def _search_shards(
    index: VectorIndex, queries: DataFrame, k: int, radii: Sequence[int]
) -> DataFrame:
    """Search every shard with every query block. Each shard tries ``radii`` in order until it has ``k`` candidates."""
    dim = len(index.quantizer.centre)
    num_blocks = max(math.ceil(queries.count() / index.block_rows), 1)
    query_rows = _encode_vectors(queries, index.quantizer).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    query_rows = query_rows.withColumn("shard", _explode_partition_ids(index.shards))
    index_rows = index.rows.withColumn("block", _explode_partition_ids(num_blocks))

    tiles = query_rows.groupBy("shard", "block").cogroup(
        index_rows.groupBy("shard", "block")
    )
    hits = tiles.applyInArrow(
        lambda block, shard: _search_shard(block, shard, dim, radii, k),
        "query_id long, id long, score double",
    )
    return _select_top_k(hits, k)


def _search_shard(
    block: pa.Table, shard: pa.Table, dim: int, radii: Sequence[int], k: int
) -> pa.Table:
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(shard, dim)
    multi_index = MultiIndex(shard["code"].to_numpy().view(np.uint64))
    queries = zip(
        block["id"].to_numpy(),
        block["code"].to_numpy().view(np.uint64),
        _to_matrix(block, dim),
        strict=True,
    )
    hits = {}
    for query_id, code, vector in queries:
        for radius in radii:
            candidates = multi_index.within(code, radius)
            candidates = candidates[ids[candidates] != query_id]
            nearest = _select_nearest_ids(
                ids[candidates], _euclidean_distances(vectors[candidates], vector), k
            )
            if len(nearest[0]) == min(k, len(ids)):
                break
        hits[query_id] = _select_nearest_ids(
            *map(
                np.concatenate, zip(nearest, hits.get(query_id, nearest), strict=True)
            ),
            k,
        )
    chunks = [
        (ids[:0], ids[:0], np.zeros(0)),
        *((np.full(len(top_k[0]), key), *top_k) for key, top_k in hits.items()),
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*chunks, strict=True)],
        ["query_id", "id", "score"],
    )


def _select_nearest_ids(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` distinct ids with the lowest scores, along with those scores."""
    best_row_by_id = {}
    for row in np.lexsort([ids, scores]):
        best_row_by_id.setdefault(ids[row], row)
        if len(best_row_by_id) == k:
            break
    rows = list(best_row_by_id.values())
    return ids[rows], scores[rows]
