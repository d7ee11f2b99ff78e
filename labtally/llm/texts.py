"""Helpers for applying vectorised functions to a text column in size-bounded slices of whole rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labtally.llm.ragged import lengths_to_offsets, concat_ranges, mix64, segment_sums

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOWERCASE_LOOKUP = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts: each word's byte range in ``data`` and hash, with per-text word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def select_id_and_text(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select an operator's input columns, using the fixed aliases ``id`` and ``text`` to avoid name collisions."""
    return docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).cast("string").alias("text"),
        *extra_columns,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``output_ddl``. ``func`` must return one array per new column."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])
    passthrough_names = passthrough_schema.names
    output_names = schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                passthrough_arrays = [
                    batch[name][row_slice] for name in passthrough_names
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *func(batch["text"][row_slice])], output_names
                )

    return map_batches(df, process_batches, schema)


def map_batches(
    df: DataFrame, func: Callable[[Iterable], Iterator], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with memory settings suited to wide rows.

    Several copies of each batch are held off-heap, so this sets a small Arrow batch byte limit on the session
    unless one is already configured. Arrow is also switched to the system allocator that NumPy uses, so a
    worker doesn't retain the peak memory of two allocators.
    """

    def run_with_system_pool(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())
        return func(batches)

    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, "8m"))
    return df.mapInArrow(run_with_system_pool, schema)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of ``texts``, each covering at most ``slice_bytes`` bytes plus one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // slice_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
        if start < end
    ]


def pack_texts(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix`` and return a flat byte buffer and offsets. Nulls count as empty."""
    prefix_scalar, suffix_scalar, empty = (
        pa.scalar(value, pa.large_binary()) for value in (prefix, suffix, b"")
    )
    joined = pc.binary_join_element_wise(
        prefix_scalar,
        texts.cast(pa.large_binary()).fill_null(empty),
        suffix_scalar,
        empty,
    )
    _, offsets_buffer, data_buffer = joined.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(joined) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def unpack_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a flat byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def read_uints_at(data: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    """Read a little-endian unsigned integer of ``width`` bytes at each position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=(1,))[positions]


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, split texts into words, and compute a 64-bit hash over all bytes of each word."""
    data, text_offsets = pack_texts(texts, suffix=b" ")
    data = _LOWERCASE_LOOKUP.take(data)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    lengths = ends - starts

    chunk_counts = (lengths + 7) >> 3
    positions = concat_ranges(starts, chunk_counts, step=8)
    bytes_left = np.repeat(ends, chunk_counts) - positions
    chunk_values = (
        read_uints_at(data, positions, 8)
        & _LEADING_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    hashes = segment_sums(
        mix64(mix64(chunk_values) + bytes_left.view(np.uint64)),
        lengths_to_offsets(chunk_counts),
    )
    return Words(data, starts, lengths, hashes, np.searchsorted(starts, text_offsets))
