"""Language-independent text features for quality scoring."""

import string

import numpy as np
import pyarrow as pa

from pentaframe.llm import arrays
from pentaframe.llm.texts import NOT_LINE_FEED, Texts, Words

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~+=_\\",
    "markup": "|<>[]{}",
    "line_breaks": "\n",
}
_WORD_RATIO_NAMES = (
    "short_words",
    "long_words",
    "stutters",
    "recurring_pairs",
    "recurring_phrases",
    "recurring_lines",
)
_RATIO_NAMES = (*_BYTE_CLASSES, *_WORD_RATIO_NAMES)

# The square root of each ratio is included so that a linear model can fit nonlinear effects.
FEATURE_NAMES = (
    *_RATIO_NAMES,
    *(f"root_of_{name}" for name in _RATIO_NAMES),
    "log_words",
    "log_word_length",
)

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_PHRASE_WORDS = 5

# Smoothing terms added to the denominators, so that one unusual character does not inflate a short text's ratio.
_PRIOR_BYTES, _PRIOR_WORDS = 12, 2


def _count_byte_classes(texts: Texts) -> np.ndarray:
    classes = texts.translated(_CLASS_OF_BYTE)
    n_classes = len(_BYTE_CLASSES)
    positions = np.flatnonzero(classes)
    bin_indices = (
        arrays.segment_ids(np.searchsorted(positions, texts.offsets)) * n_classes
        + classes[positions]
        - 1
    )
    return np.bincount(
        bin_indices, minlength=(len(texts.offsets) - 1) * n_classes
    ).reshape(-1, n_classes)


def _count_repeated_ngrams(words: Words, size: int) -> np.ndarray:
    """Count the n-grams of length ``size`` in each text that duplicate an earlier one."""
    in_bounds = words.remaining() >= size
    _, distinct_offsets = words.distinct(words.window_hashes(size), in_bounds)
    return arrays.segment_sum(in_bounds, words.offsets) - np.diff(distinct_offsets)


def text_features(column: pa.Array) -> np.ndarray:
    """Compute one row of :data:`FEATURE_NAMES` per text. All features are 0 for an empty text."""
    texts = Texts.of(column)
    words = texts.words()
    lines = texts.words(NOT_LINE_FEED)
    lengths = words.stops - words.starts
    hashes = words.hashes()
    equals_next_word = (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
    masks = lengths <= _SHORT_WORD_BYTES, lengths >= _LONG_WORD_BYTES, equals_next_word
    word_counts = [arrays.segment_sum(mask, words.offsets) for mask in masks]
    word_counts += [
        _count_repeated_ngrams(words, 2),
        _count_repeated_ngrams(words, _PHRASE_WORDS),
    ]
    ratios = np.column_stack(
        [
            _count_byte_classes(texts)
            / (np.diff(texts.offsets) + _PRIOR_BYTES)[:, None],
            np.column_stack(word_counts) / (words.counts() + _PRIOR_WORDS)[:, None],
            _count_repeated_ngrams(lines, 1) / (lines.counts() + _PRIOR_WORDS),
        ]
    )
    mean_word_length = arrays.segment_sum(lengths, words.offsets) / words.counts().clip(
        min=1
    )
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.log1p(words.counts()), np.log1p(mean_word_length)]
    )
