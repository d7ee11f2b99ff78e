"""SentencePiece unigram encoding by Viterbi search, with lossless decoding.

Each text is prefixed with a space and segmented into the pieces with the highest total log-probability.
Out-of-vocabulary characters use byte fallback. Texts aren't normalised, and a literal space marker
character is also encoded as bytes, so decoding always restores the original text.

Texts are first pre-tokenized into *words* at every byte pair that occurs in no piece, such as a letter followed
by a space. Every segmentation has a boundary there, so each distinct word in a batch is searched only once.
"""

from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.double_array import STOP_BYTE, DoubleArrayTrie
from labtally.llm.pieces import SPACE_MARKER, PieceVocabulary
from labtally.llm.ragged import lengths_to_offsets, concat_ranges, segment_sums
from labtally.llm.texts import (
    select_id_and_text,
    map_batches,
    map_texts,
    pack_texts,
    slice_by_bytes,
    unpack_texts,
)

LATTICE_BYTES = 1 << 16

_FALLBACK_PENALTY = 10.0
_SCORE_GRID = 1 << 20
# Larger slices contain more repeated words, so they benefit more from deduplication.
_SLICE_BYTES = 1 << 22
_DECODED_BYTES, _DECODED_ROWS = 1 << 17, 64


class UnigramTokenizer:
    """Encodes and decodes Arrow arrays using a vocabulary with byte fallback."""

    def __init__(self, vocabulary: PieceVocabulary):
        if len(vocabulary.byte_ids) != 256:
            raise ValueError("the vocabulary has no byte pieces to fall back on")
        surface_to_id = {
            piece.replace(SPACE_MARKER, " ").encode(): piece_id
            for piece, piece_id in vocabulary.ids.items()
        }
        self._trie = DoubleArrayTrie(surface_to_id)
        self._longest = max(map(len, surface_to_id), default=1)
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [
                first << 8 | second
                for surface in surface_to_id
                for first, second in pairwise(surface)
            ]
        ] = False
        self._byte_ids = np.array(vocabulary.byte_ids)
        self._scores = np.zeros(vocabulary.size)
        self._scores[list(vocabulary.ids.values())] = [
            vocabulary.scores[piece] for piece in vocabulary.ids
        ]
        # Penalise a byte-fallback character once, on its leading byte, so it scores below every regular piece.
        self._scores[self._byte_ids[np.arange(256) >> 6 != 0b10]] = (
            self._scores.min() - _FALLBACK_PENALTY
        )
        # Quantise scores so sums are exact and equally good segmentations tie regardless of position in the text.
        self._scores = np.round(self._scores * _SCORE_GRID) / _SCORE_GRID
        self._is_piece = np.array(
            [bytes([byte]) in surface_to_id for byte in range(256)]
        )

        id_to_surface = {
            piece_id: surface for surface, piece_id in surface_to_id.items()
        }
        id_to_surface |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(vocabulary.byte_ids)
        }
        self._surfaces, self._surface_bounds = pack_texts(
            pa.array(map(id_to_surface.get, range(vocabulary.size)), pa.binary())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        chunks = [texts[row_slice] for row_slice in slice_by_bytes(texts)] or [texts]
        pretokenized = [self._split(chunk) for chunk in chunks]
        words = pa.concat_arrays(
            [chunk_words for chunk_words, _ in pretokenized]
        ).dictionary_encode()
        segmentations = [
            self._best_pieces(words.dictionary[word_slice])
            for word_slice in slice_by_bytes(words.dictionary, LATTICE_BYTES)
        ]
        ids, counts = (
            np.concatenate(column)
            for column in zip((np.zeros(0, int),) * 2, *segmentations, strict=True)
        )
        ids = ids.astype(np.int32)
        starts = lengths_to_offsets(counts)

        encoded = []
        remaining_indices = words.indices.to_numpy()
        for chunk, (chunk_words, offsets) in zip(chunks, pretokenized, strict=True):
            word_indices, remaining_indices = np.split(
                remaining_indices, [len(chunk_words)]
            )
            piece_ids = ids[concat_ranges(starts[word_indices], counts[word_indices])]
            encoded.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(counts[word_indices])[offsets],
                    piece_ids,
                    mask=chunk.is_null(),
                )
            )
        return pa.concat_arrays(encoded)

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes and strip the leading space. Null, control and unknown ids are skipped."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        max_id = len(self._scores) - 1
        clipped_ids = ids.clip(0, max_id)
        starts = self._surface_bounds[clipped_ids]
        lengths = np.diff(self._surface_bounds)[clipped_ids] * (ids == clipped_ids)
        text_lengths = segment_sums(
            lengths, lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        )
        decoded = unpack_texts(
            self._surfaces[concat_ranges(starts, lengths)],
            lengths_to_offsets(text_lengths),
        )
        texts = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(encoded.is_valid(), texts, None)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat array of words and per-text word offsets. Empty texts get no leading space."""
        non_empty = pc.binary_length(texts).fill_null(0).to_numpy() > 0
        data, offsets = pack_texts(texts.filter(non_empty), prefix=b" ")
        is_start = self._never_joined[np.roll(data, 1).astype(np.uint16) << 8 | data]
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        return (
            unpack_texts(data, np.append(starts, len(data))),
            np.searchsorted(starts, offsets)[lengths_to_offsets(non_empty)],
        )

    def _best_pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of each word's best segmentation, and the piece count per word."""
        data, offsets = pack_texts(words, suffix=STOP_BYTE)
        if len(data) <= 4 * LATTICE_BYTES:
            starts, ends, ids = self._lattice(data)
            edges = _viterbi_path(starts, ends, self._scores[ids], len(data))
            ids_by_end = np.where(edges < 0, -1, ids[edges])
        else:
            ids_by_end = self._best_pieces_in_windows(data)
        ids_by_end[offsets[1:] - 1] = -1
        return ids_by_end[ids_by_end >= 0], segment_sums(
            ids_by_end >= 0, offsets, np.int64
        )

    def _best_pieces_in_windows(self, data: np.ndarray) -> np.ndarray:
        """Return the best-path piece id ending at each byte, or -1. Windowing bounds the lattice size for long words."""
        best_scores = array("d", [0]) + array("d", [-np.inf]) * len(data)
        backpointers = array("i", [0]) * len(best_scores)
        for offset in range(0, len(data), LATTICE_BYTES):
            starts, ends, ids = self._lattice(
                np.append(
                    data[offset : offset + LATTICE_BYTES + self._longest], data[-1]
                )
            )
            num_window_edges = np.count_nonzero(
                starts < min(LATTICE_BYTES, len(data) - offset)
            )
            order = np.argsort(starts, kind="stable")[:num_window_edges]
            edges = (
                column[order].tolist()
                for column in (offset + starts, offset + ends, ids, self._scores[ids])
            )
            for start, end, piece_id, score in zip(*edges, strict=True):
                if best_scores[start] + score > best_scores[end]:
                    best_scores[end], backpointers[end] = (
                        best_scores[start] + score,
                        piece_id,
                    )
        ids_by_end = np.full(len(data), -1, np.int32)
        position = len(data)
        lengths = np.diff(self._surface_bounds).tolist()
        while position:
            ids_by_end[position - 1] = backpointers[position]
            position -= lengths[backpointers[position]]
        return ids_by_end

    def _lattice(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece match in ``data``, including byte fallbacks."""
        fallback_starts = np.flatnonzero(~self._is_piece[data])
        fallbacks = (
            fallback_starts,
            fallback_starts + 1,
            self._byte_ids[data[fallback_starts]],
        )
        return tuple(
            map(np.concatenate, zip(self._trie.matches(data), fallbacks, strict=True))
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: UnigramTokenizer,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Encode each row's full text and return its id, ``piece_ids`` and ``n_pieces``, without a shuffle.

    With ``verify``, every row is also decoded and a ``round_trip`` column reports whether it matches the input.
    Segmentation ties are broken in favour of the longer last piece. Empty text has no pieces; null text has null
    ``piece_ids`` and a count of 0. Null and duplicate row ids pass through, empty input yields no rows, and
    other columns are ignored.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = tokenizer.encode(texts)
        columns = [encoded, encoded.value_lengths().fill_null(0).cast(pa.int64())]
        if verify:
            decoded = pa.concat_arrays(
                [
                    tokenizer.decode(encoded[row_slice])
                    for row_slice in slice_by_bytes(texts, _DECODED_BYTES)
                ]
            )
            columns.append(
                pc.coalesce(
                    pc.equal(decoded, texts.cast(decoded.type)), texts.is_null()
                )
            )
        return columns

    output_ddl = "piece_ids array<int>, n_pieces long" + (
        ", round_trip boolean" if verify else ""
    )
    encoded_df = map_texts(
        select_id_and_text(docs, id_column, text_column),
        encode_batch,
        output_ddl,
        _SLICE_BYTES,
    )
    return encoded_df.withColumnRenamed("id", id_column)


def decode_documents(
    encoded_df: DataFrame,
    tokenizer: UnigramTokenizer,
    *,
    id_column: str = "doc_id",
    pieces_column: str = "piece_ids",
) -> DataFrame:
    """Decode each row's piece ids and return its id and ``text``, without a shuffle.

    A null list decodes to null and an empty list to an empty string. Null, control and unknown piece ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate row ids pass through, empty input
    yields no rows, and other columns are ignored.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_DECODED_ROWS):
                yield pa.record_batch(
                    [chunk["id"], tokenizer.decode(chunk["pieces"]).cast(pa.binary())],
                    ["id", "bytes"],
                )

    pieces_df = encoded_df.select(
        F.col(id_column).alias("id"),
        F.col(pieces_column).cast("array<long>").alias("pieces"),
    )
    decoded_df = map_batches(
        pieces_df,
        decode_batches,
        pieces_df.select("id", F.lit(None).cast("binary").alias("bytes")).schema,
    )
    return decoded_df.select(
        F.col("id").alias(id_column),
        F.make_valid_utf8(F.col("bytes").cast("string")).alias("text"),
    )


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the index of the best-path edge ending at each of ``size`` bytes, or -1 if none ends there.

    The lattice splits into independent segments at positions that no edge spans. Segments are processed in lockstep,
    one position each per step. The edges in a step have distinct ends, so it is a single vectorised update.
    """
    spanning_counts = np.cumsum(
        np.bincount(starts + 1, minlength=size + 1)
        - np.bincount(ends, minlength=size + 1)
    )
    is_boundary = spanning_counts == 0
    boundaries = np.flatnonzero(is_boundary)
    depths = starts - np.repeat(boundaries[:-1], np.diff(boundaries))[starts]
    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    sources = starts[order]
    targets = ends[order]
    edge_scores = scores[order]

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for lo, hi in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
        path_scores = edge_scores[lo:hi] + (best_scores[sources[lo:hi]] if lo else 0)
        improved = (path_scores > best_scores[targets[lo:hi]]).nonzero()[0]
        improved_targets = targets[lo:hi][improved]
        best_scores[improved_targets], backpointers[improved_targets] = (
            path_scores[improved],
            order[lo:hi][improved],
        )

    edges_by_end = np.full(size, -1)
    positions = boundaries[1:]
    while len(positions):
        edges_by_end[positions - 1] = edges = backpointers[positions]
        positions = starts[edges]
        positions = positions[~is_boundary[positions]]
    return edges_by_end
