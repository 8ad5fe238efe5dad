"""SentencePiece vocabulary (Kudo and Richardson 2018): model loading, word splitting and decoding."""

import math
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from pentaframe.llm import arrays
from pentaframe.llm.texts import SPACE, Texts

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class PieceModel:
    """``pieces`` maps piece text (with plain spaces) to its id and score; unknown characters fall back to byte ids."""

    pieces: dict[str, tuple[int, float]]
    first_byte_id: int
    is_bpe: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model. It must be lossless: byte fallback enabled and no normalization."""
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        probe = " a  \uff21\t"
        first_byte_id = model.piece_to_id("<0x00>")
        if not model.is_byte(first_byte_id) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(
                "The model must have byte fallback and a dummy prefix, and must not normalize text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): (
                piece_id,
                model.get_score(piece_id),
            )
            for piece_id in range(model.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        # Unigram scores are log probabilities; BPE scores are negated ranks.
        return cls(
            pieces,
            first_byte_id,
            all(score.is_integer() for _, score in pieces.values()),
        )

    def _completion_score(self, piece: str) -> float:
        """Return the lowest score among the BPE merges that build a piece, or ``-inf`` if it is unreachable."""
        parts = list(piece)
        min_score = self.pieces[piece][1]
        while len(parts) > 1:
            scores = [
                self.pieces.get(left + right, (0, -math.inf))[1]
                for left, right in pairwise(parts)
            ]
            index = scores.index(max(scores))
            min_score = min(min_score, max(scores))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return min_score

    @cached_property
    def costs(self) -> dict[str, float]:
        """The negated score of each piece that can appear in an encoding."""
        scores = {
            text: self._completion_score(text) if self.is_bpe else raw_score
            for text, (_, raw_score) in self.pieces.items()
        }
        return {text: -score for text, score in scores.items() if math.isfinite(score)}

    @cached_property
    def unknown_cost(self) -> float:
        """The cost of an unknown character, which SentencePiece sets to the highest piece cost plus 10."""
        return 10 - min(score for _, score in self.pieces.values())

    @cached_property
    def longest_piece(self) -> int:
        """The length of the longest piece, in characters."""
        return max(map(len, self.pieces))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a local model file, by default from the directory in the ``TOKENIZER_DIR`` environment variable."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return PieceModel.parse(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)).read_bytes()
    )


class WordSplitter:
    """Splits texts between characters that are never adjacent in a piece, so segmentation is unaffected."""

    def __init__(self, model: PieceModel):
        byte_pairs = {pair for text in model.pieces for pair in pairwise(text.encode())}
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in byte_pairs:
            can_split[pair] = False
        self._may_cut = can_split.ravel()

    def split(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split valid UTF-8 texts into a flat word array and per-text offsets. Non-empty texts get a leading space."""
        texts = Texts.of(column)
        is_nonempty = np.diff(texts.offsets) > 0
        data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], SPACE)
        offsets = texts.offsets + arrays.lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )


class PieceDecoder:
    """Decodes lists of token ids back into text."""

    def __init__(self, model: PieceModel):
        bytes_by_id = {
            piece_id: text.encode() for text, (piece_id, _) in model.pieces.items()
        }
        bytes_by_id |= {
            model.first_byte_id + byte: bytes([byte]) for byte in range(256)
        }
        # The extra empty entry at the end is the sentinel for out-of-range ids.
        self._spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(max(bytes_by_id) + 2)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list to UTF-8 bytes and strip the leading space. Control, null and unknown ids are skipped."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sentinel_id = len(self._spellings) - 1
        pieces = Texts.of(
            self._spellings.take(
                np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
            )
        )
        texts = Texts(pieces.data, pieces.offsets[arrays.list_offsets(id_lists)])
        starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        is_prefix = np.zeros(len(texts.data), bool)
        is_prefix[starts] = texts.data[starts] == SPACE
        return texts.without(is_prefix)
