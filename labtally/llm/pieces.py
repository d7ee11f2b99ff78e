"""Load a SentencePiece vocabulary from its model file."""

import math
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from sentencepiece import SentencePieceProcessor

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary of ``size`` token ids.

    ``ids`` and ``scores`` map each text piece to its id and log-probability. ``byte_ids`` holds the ids of
    the 256 byte-fallback pieces, if present. All other ids are control symbols, never produced from text.
    """

    size: int
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, model_file: str | None = None) -> Self:
        """Load a local model file, defaulting to :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

        A unigram model stores log-probabilities. A BPE model stores integer merge ranks, which follow
        frequency order and are converted to log-probabilities using Zipf's law.
        """
        path = model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        all_ids = range(model.vocab_size())
        ids = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        }
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ids, 1)
            }
        return cls(
            len(all_ids),
            ids,
            scores,
            tuple(sorted(filter(model.is_byte, all_ids), key=model.id_to_piece)),
        )
