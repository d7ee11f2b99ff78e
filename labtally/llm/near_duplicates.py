"""Near-duplicate document detection using MinHash LSH and connected components.

1. Compute MinHash sketches in one pass over the texts. Of documents with identical shingle sets, only one
   moves on to the next step.
2. Hash each signature band to an LSH bucket and compare the bucket's members with its leader (the smallest
   id). This takes linear time and resolves a cluster of close duplicates of any size.
3. If the remaining members of a bucket still span several components, compare those outside the largest
   component with the rest of the bucket. If there are many, as when pages share a template, first prune
   those with too few shared shingles to reach the threshold. A candidate is therefore skipped only if it is
   already connected or provably not a duplicate.
4. Compute connected components from the edges with the large-star/small-star algorithm.

Comparisons run in tiles of bounded size. Each tile filters on signatures, verifies matches on the full shingle
sets, and emits only edges that merge components, so it returns fewer edges than it has documents. Only the
texts of candidates are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.components import connected_components
from labtally.llm.groups import join_totals, add_salt, salt_bitmask, with_group_totals
from labtally.llm.minhash import MINHASH_DTYPE, SKETCH_COLUMNS, ShingleSets, MinHash
from labtally.llm.texts import select_id_and_text, map_texts, pack_texts
from labtally.operators.joins import among, not_among, split_by_bloom_filter
from labtally.sources.scratch import ScratchDir

SHINGLES_PER_BLOCK = 1 << 19

_SET_FINGERPRINT_KEYS = ["set_sum", "set_check"]
_MEMBER_COLUMNS = ["bucket", "id", "component", "weight"]
_TILE_KEYS = ["group", "row_block", "column_block"]
_SKETCH_SLICE_BYTES = 1 << 18


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates and return each row's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    Shingles are extracted from the full text, with ASCII letters lowercased, and compared as 64-bit
    hashes. A task holds two blocks of documents at a time, each of about ``block_shingles`` shingles.

    A text that is null or has no words has no shingles and forms its own component. A row with a null id is
    never matched, has a null component and is kept. Rows with a duplicate id each get an output row, all in
    the same component. Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "id", F.col("id").cast("long")
    )
    with ScratchDir(spark, "near-duplicates") as scratch:
        sketches = scratch.hold(
            map_texts(texts, minhash.sketch, SKETCH_COLUMNS, _SKETCH_SLICE_BYTES)
        )
        valid_sketches = sketches.filter(F.isnotnull("id") & (F.col("n_shingles") > 0))
        exact_duplicates = scratch.hold(
            _find_duplicates_by_key(
                valid_sketches.select("id", *_SET_FINGERPRINT_KEYS),
                _SET_FINGERPRINT_KEYS,
            )
        )
        unique_sketches = not_among(
            valid_sketches, exact_duplicates, ["id", *_SET_FINGERPRINT_KEYS]
        )

        members = scratch.hold(
            _find_duplicates_by_key(
                _assign_lsh_buckets(unique_sketches, minhash), ["bucket"]
            )
        )
        candidates = scratch.hold(_get_candidates(members, texts, valid_sketches))
        initial_components = connected_components(
            _find_similar_pairs(
                _build_leader_tiles(members, block_shingles), candidates, minhash
            ),
            scratch,
        )
        labelled_members = scratch.hold(
            _with_component(members.drop("leader"), initial_components)
        )
        unresolved = scratch.hold(
            _find_unresolved_members(labelled_members, block_shingles)
        )
        if not (oversized := unresolved.filter("outer_blocks > 1")).isEmpty():
            pruned = _find_unresolved_members(
                _prune_by_similarity_bound(oversized, candidates, minhash, scratch),
                block_shingles,
            )
            unresolved = scratch.hold(
                unresolved.filter("outer_blocks = 1").unionByName(pruned)
            )
        remaining_candidates, _ = split_by_bloom_filter(candidates, unresolved, ["id"])
        remaining_edges = _find_similar_pairs(
            _build_unresolved_tiles(unresolved, minhash), remaining_candidates, minhash
        )

        components = connected_components(
            initial_components.union(remaining_edges).union(
                exact_duplicates.select("id", "leader")
            ),
            scratch,
        )
        result = _with_component(
            sketches.select("id", "n_shingles"), components
        ).select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.col("component").alias("component_id"),
            F.equal_null("id", "component").alias("kept"),
        )
        return ScratchDir(spark, "components").hold(result)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns.

    If several rows share a kept id, the one whose text sorts last is retained. Rows without a duplicate
    aren't shuffled.
    """
    components = near_duplicates(
        docs, minhash, id_column=id_column, text_column=text_column
    )
    id_counts = components.groupBy(F.col(id_column).alias("id"), "kept").count()
    duplicate_ids = ScratchDir(docs.sparkSession, "duplicates").hold(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.struct("*").alias("row")
    )
    deduplicated = not_among(rows, duplicate_ids, ["id"])
    if not (kept_duplicate_ids := duplicate_ids.filter("kept")).isEmpty():
        selected_row = F.max_by(
            "row", F.struct(F.col("row")[text_column], F.to_json("row"))
        ).alias("row")
        deduplicated = deduplicated.union(
            among(rows, kept_duplicate_ids, ["id"]).groupBy("id").agg(selected_row)
        )
    return deduplicated.select("row.*")


def _find_duplicates_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows that share ``keys`` with a smaller id, adding the group's smallest id as ``leader``."""
    duplicate_groups = with_group_totals(
        df, keys, "id", F.min("id").alias("leader"), having=F.min("id") < F.max("id")
    )
    return duplicate_groups.filter(F.col("id") != F.col("leader"))


def _assign_lsh_buckets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per document and band. The bucket id modulo the number of bands is the band index."""
    band = F.col("band")
    band_bytes = minhash.band_width * MINHASH_DTYPE.itemsize
    band_hash = F.shiftright(
        F.xxhash64(F.substring("signature", band * band_bytes + 1, band_bytes)), 1
    )
    return sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    ).select(
        "id",
        (F.col("n_shingles") + minhash.hashes).alias("weight"),
        (band_hash - F.pmod(band_hash, F.lit(minhash.bands)) + band).alias("bucket"),
    )


def _get_candidates(
    members: DataFrame, texts: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return the text and signature of every document that shares a bucket with another."""
    ids = members.select(F.explode(F.array("id", "leader")).alias("id")).distinct()
    signatures = among(sketches.select("id", "signature"), ids, ["id"]).distinct()
    return among(texts, ids, ["id"]).distinct().join(signatures.hint("merge"), "id")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _build_leader_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles of one leader and one block of its members. Pairs are deduplicated across buckets."""
    pairs = members.select("leader", "id", "weight").distinct()
    sized_pairs = with_group_totals(
        pairs,
        ["leader"],
        "id",
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
    )
    assignments = sized_pairs.withColumn(
        "column_block", _assign_block(F.col("blocks"))
    ).select(
        F.col("leader").alias("group"),
        "column_block",
        F.explode(F.array("id", "leader")).alias("id"),
    )
    is_leader = F.col("id") == F.col("group")
    return assignments.distinct().withColumns(
        {
            "row_block": F.lit(0),
            "band": F.lit(0),
            "component": F.col("id"),
            "is_row": is_leader,
            "is_column": ~is_leader,
        }
    )


def _find_unresolved_members(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the members of multi-component buckets, with the largest (``main``) component and block counts.

    ``outer_blocks`` is the number of blocks for members outside that component and ``main_blocks`` for those
    inside. A small bucket is a single outer block.
    """
    members = add_salt(members, "id")
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), salt_bitmask()
    )
    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    buckets = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("main"),
        F.ceil((total_weight - max_weight) / block_shingles).alias("outer_blocks"),
        F.when(total_weight > block_shingles, F.ceil(max_weight / block_shingles))
        .otherwise(0)
        .alias("main_blocks"),
        salt_bitmask(),
    )
    return join_totals(members, buckets.filter("outer_blocks > 0"), ["bucket"])


def _prune_by_similarity_bound(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, scratch: ScratchDir
) -> DataFrame:
    """Keep the members that could match another component, using a linear-time Jaccard upper bound.

    A shingle is *shared* if it occurs in at least two components. The intersection is at most the member's
    shared shingle count. The union is all of its shingles plus the other document's remaining ones, which number
    at least the bucket's minimum unshared count, and at least its minimum set size minus that intersection.
    Texts with the same id are counted together, which only loosens the bound.
    """
    texts = (
        members.select("id", "component")
        .distinct()
        .join(candidates.drop("signature").hint("merge"), "id")
    )
    shingle_sets = map_texts(
        texts, minhash.sets, "shingles array<long>", _SKETCH_SLICE_BYTES
    )
    shingles = (
        shingle_sets.withColumn("size", F.size("shingles"))
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    shared_shingles = with_group_totals(
        shingles, ["shingle"], "id", having=F.min("component") < F.max("component")
    )
    counts = scratch.hold(
        shared_shingles.groupBy("id").agg(
            F.min("size").alias("size"), F.count("*").alias("shared")
        )
    )

    size = F.col("size")
    max_overlap = F.col("shared")
    threshold = minhash.exact_threshold
    bucket_minimums = F.min(size - max_overlap).alias("fewest_own"), F.min(size).alias(
        "smallest"
    )
    member_stats = with_group_totals(
        members.select(*_MEMBER_COLUMNS).join(counts.hint("merge"), "id"),
        ["bucket"],
        "id",
        *bucket_minimums,
    )
    min_union = size + F.greatest("fewest_own", F.col("smallest") - max_overlap)
    may_match = max_overlap * threshold.denominator >= min_union * threshold.numerator
    return scratch.hold(member_stats.filter(may_match).select(*_MEMBER_COLUMNS))


def _build_unresolved_tiles(unresolved: DataFrame, minhash: MinHash) -> DataFrame:
    """Build tiles covering every pair of bucket members that aren't both in the main component.

    Outer blocks are numbered first and paired with every block. Main blocks are never paired with each other.
    """
    outer_blocks = F.col("outer_blocks")
    main_blocks = F.col("main_blocks")
    block = F.col("block")
    in_main = (F.col("component") == F.col("main")) & (main_blocks > 0)
    num_partners = F.when(in_main, outer_blocks).otherwise(outer_blocks + main_blocks)
    assigned_block = F.when(
        in_main, outer_blocks + _assign_block(main_blocks)
    ).otherwise(_assign_block(outer_blocks))
    return (
        unresolved.withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .select(
            "id",
            "component",
            F.col("bucket").alias("group"),
            F.least("block", "partner").alias("row_block"),
            F.greatest("block", "partner").alias("column_block"),
            F.pmod("bucket", F.lit(minhash.bands)).alias("band"),
            (block <= F.col("partner")).alias("is_row"),
            (block >= F.col("partner")).alias("is_column"),
        )
    )


def _find_similar_pairs(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    grouped_tiles = tiles.join(candidates.hint("merge"), "id").groupBy(*_TILE_KEYS)
    return grouped_tiles.applyInArrow(
        lambda tile: _find_similar_pairs_in_tile(tile, minhash), "id long, other long"
    )


def _find_similar_pairs_in_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare a tile's rows with its columns, skipping pairs already covered by an earlier band."""
    components = tile["component"].to_numpy().copy()
    is_pending = tile["is_column"].to_numpy().copy()
    signatures = (
        pack_texts(tile["signature"].combine_chunks())[0]
        .view(MINHASH_DTYPE)
        .reshape(len(tile), -1)
    )
    earlier_bands = minhash.band_keys(signatures, tile["band"][0].as_py())
    shingle_sets, edges = None, []
    for row in np.flatnonzero(tile["is_row"].to_numpy()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        candidates = candidates[
            ~(earlier_bands[candidates] == earlier_bands[row]).any(axis=1)
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1)
            >= minhash.least_agreement
        ]
        if len(candidates):
            shingle_sets = shingle_sets or ShingleSets(
                tile["text"].combine_chunks(), minhash
            )
            matched_components = np.unique(
                components[shingle_sets.similar(row, candidates)]
            )
            edges += [(components[row], other) for other in matched_components]
            components[np.isin(components, matched_components)] = components[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["id", "other"])
