"""Repetition-based quality rules, computed from a suffix array of each document's words.

Suffixes that start with the same words are adjacent in the array and form a longest common prefix (LCP)
interval. The deepest interval containing a suffix gives the longest repeat starting at its first word.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.llm import arrays
from pentaframe.llm.suffix_ranks import Ranking
from pentaframe.llm.texts import NOT_LINE_FEED, NOT_SPACE, Texts, Words, map_texts

_SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
_PHRASE_WORDS = 3

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_covered bigint, longest_repeat bigint, spans array<struct<start: int, stop: int>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must meet to be kept. Lengths are in words."""

    min_words: int = 50
    max_phrase_percent: int = 50
    repeat_words: int = 8
    max_covered_percent: int = 40
    max_repeat_words: int = 200


def longest_repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that also occurs elsewhere in its text.

    Suffixes are sorted by prefix doubling (Manber and Myers 1993). The ranks from each doubling step then
    give the LCP length of adjacent suffixes, one bit at a time.
    """
    text_ends = np.repeat(words.offsets[1:], words.counts())
    ranking, levels = Ranking(words.codes()), []
    while len(tied := ranking.tied()):
        levels.append((ranking.ranks.astype(np.int32), tied.astype(np.int32)))
        ranking.refine(ranking.ranks_at(tied + 2 ** (len(levels) - 1), text_ends[tied]))

    next_suffix = np.empty_like(ranking.order)
    lcp_next = np.zeros_like(ranking.order)
    next_suffix[ranking.order] = np.roll(ranking.order, -1)
    for level, (ranks, suffixes) in reversed(list(enumerate(levels))):
        suffixes = suffixes[suffixes != ranking.order[-1]]
        left = suffixes + lcp_next[suffixes]
        right = next_suffix[suffixes] + lcp_next[suffixes]
        ranks_match = ranks.take(left, mode="clip") == ranks.take(right, mode="clip")
        lcp_next[
            suffixes[ranks_match & (np.maximum(left, right) < text_ends[suffixes])]
        ] += (2**level)
    lcp_prev = np.empty_like(lcp_next)
    lcp_prev[next_suffix] = lcp_next
    return np.maximum(lcp_next, lcp_prev)


def _maximal_repeat_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Flag the words in maximal repeats (those not contained in a longer one) of at least ``min_length`` words."""
    starts = np.flatnonzero((lengths >= min_length) & (lengths >= np.roll(lengths, 1)))
    return arrays.spans_to_mask(starts, starts + lengths[starts], len(lengths))


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(NOT_LINE_FEED)
    is_duplicate = np.searchsorted(words.starts, lines.stops) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate[np.unique(lines.codes(), return_index=True)[1]] = False
    return arrays.segment_sum(is_duplicate, lines.offsets)


def _measure(rows: pa.RecordBatch, repeat_words: int) -> list:
    texts = Texts.of(rows["text"])
    words = texts.words()
    repeat_lengths = longest_repeat_lengths(words)
    is_covered = _maximal_repeat_mask(repeat_lengths, repeat_words)
    return [
        words.counts(),
        arrays.segment_sum(
            texts.begins_character() & texts.translated(NOT_SPACE, bool), texts.offsets
        ),
        arrays.segment_sum(texts.translated(_SYMBOL_MASK), texts.offsets),
        _count_duplicate_lines(texts, words),
        arrays.segment_sum(
            _maximal_repeat_mask(repeat_lengths, _PHRASE_WORDS), words.offsets
        ),
        arrays.segment_sum(is_covered, words.offsets),
        arrays.segment_max(repeat_lengths, words.offsets),
        arrays.to_span_array(is_covered, words.offsets),
    ]


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics for each text and flag whether it is ``kept``.

    Words are split on ASCII whitespace. Each output row has ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols`` (markup characters), ``n_dup_lines``, ``n_repeat_words`` (words in repeated trigrams),
    ``spans`` and ``n_covered`` (the ranges and word count of repeats of at least ``repeat_words`` words), and
    ``longest_repeat``. First occurrences are counted, and occurrences may overlap. ``base_failed`` is set if
    the text is too short or mostly repeated phrases; otherwise the text is kept unless its repeat coverage
    or longest repeat exceeds the limits.

    Rows are evaluated independently and without truncation; duplicate rows and null ids are preserved.
    A null text has no words, gets 0 for every metric and fails. A text exactly at a limit passes.
    """
    metrics = map_texts(
        docs.select("doc_id", "text"),
        partial(_measure, repeat_words=limits.repeat_words),
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_phrase_percent * n_words
    )
    within_coverage_limit = (
        100 * F.col("n_covered") <= limits.max_covered_percent * n_words
    )
    passes_rules = (
        ~base_failed
        & within_coverage_limit
        & (F.col("longest_repeat") <= limits.max_repeat_words)
    )
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})
