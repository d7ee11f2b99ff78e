"""Count greedy WordPiece tokens in linear time, without materialising them.

Greedy longest-match normally backtracks after every piece. Here each node of the vocabulary trie stores
the number of pieces emitted on a mismatch and a failure link to the node where matching resumes, so every
character is read once (Song et al., "Fast WordPiece Tokenization", 2021).
"""

from collections import deque
from collections.abc import Iterable
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from labtally.llm.pieces import SPACE_MARKER, PieceVocabulary
from labtally.llm.ragged import segment_sums
from labtally.llm.texts import select_id_and_text, map_texts

_WORD_START, _CONTINUATION, _NOWHERE = 0, 1, -1


class WordPieceCounter:
    """A token counter backed by a trie of word-initial and continuation pieces, with failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUATION, piece) for piece in continuation_pieces
        }
        self._failure, self._popped = [_NOWHERE] * len(self._children), [0] * len(
            self._children
        )
        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_CONTINUATION, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def of_word_pieces(cls, vocabulary: Iterable[str], prefix: str = "##") -> Self:
        """Build a counter from a WordPiece vocabulary in which ``prefix`` marks continuation pieces."""
        pieces = list(vocabulary)
        return cls(
            pieces,
            (
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ),
        )

    @classmethod
    def of_sentence_pieces(cls, vocabulary: PieceVocabulary) -> Self:
        """Build a counter from a SentencePiece vocabulary. Space-prefixed pieces and single characters can start a word."""
        continuation_pieces = [
            piece for piece in vocabulary.ids if SPACE_MARKER not in piece
        ]
        initial_pieces = [
            piece[1:] for piece in vocabulary.ids if piece.rfind(SPACE_MARKER) == 0
        ]
        return cls(
            [
                *initial_pieces,
                *(piece for piece in continuation_pieces if len(piece) == 1),
            ],
            continuation_pieces,
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word of any length, or 0 if greedy matching can't consume all of it."""
        children = self._children
        node = _WORD_START
        total = 0
        for character in word:
            if (child := children[node].get(character)) is None:
                child, num_popped = self._fall_back(node, character)
                if child == _NOWHERE:
                    return 0
                total += num_popped
            node = child
        while node > _CONTINUATION:
            node, total = self._failure[node], total + self._popped[node]
        return total if node == _CONTINUATION else 0

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches, and return the next node and the number of pieces popped."""
        num_popped = 0
        while True:
            node, num_popped = self._failure[node], num_popped + self._popped[node]
            if node == _NOWHERE:
                return _NOWHERE, 0
            if character in self._children[node]:
                return self._children[node][character], num_popped


def count_tokens(
    docs: DataFrame,
    counter: WordPieceCounter,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with ``n_words``, ``n_tokens`` and ``n_unknown`` for its full text, without a shuffle.

    Words are split on ASCII whitespace and aren't normalised. A word that can't be tokenized counts as one
    unknown token. Null and empty texts have zero counts. Null and duplicate ids pass through, empty input
    yields no rows, and other columns are ignored.
    """

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        piece_counts = np.array(
            [
                counter.count(word.decode(errors="replace"))
                for word in words.dictionary.to_pylist()
            ],
            int,
        )
        is_word = pc.binary_length(words.dictionary).to_numpy() > 0
        is_unknown = is_word & (piece_counts == 0)
        word_indices = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        return [
            segment_sums(values[word_indices], offsets, np.int64)
            for values in (is_word, piece_counts + is_unknown, is_unknown)
        ]

    texts = select_id_and_text(docs, id_column, text_column)
    counts = map_texts(
        texts,
        count_batch,
        "n_words long, n_tokens long, n_unknown long",
        slice_bytes=1 << 23,
    )
    return counts.withColumnRenamed("id", id_column)
