"""Find records that share at least T tokens with a query, using DivideSkip (Li, Lu and Lu 2008)."""

import heapq
import math
from bisect import bisect_left

import numpy as np

from pentaframe.llm import arrays

# The paper's estimate of the cost of probing a long posting list relative to merging it.
_PROBE_COST = 0.0085


def merge_skip(
    posting_lists: list[list[int]], min_overlap: int, start: int, stop: int
) -> dict[int, int]:
    """Return occurrence counts for records in ``[start, stop)`` found in at least ``min_overlap`` sorted lists.

    A min-heap tracks each list's current record. Records are popped until they account for ``min_overlap``
    lists. No record before the last of these can reach the threshold, so the popped lists skip ahead to it.
    """
    counts = {}
    lists_by_head = {}
    heap = []
    lists_to_advance = posting_lists
    target = start
    while True:
        for postings in lists_to_advance:
            if (
                postings[-1] >= target
                and (record_id := postings[bisect_left(postings, target)]) < stop
            ):
                if record_id in lists_by_head:
                    lists_by_head[record_id].append(postings)
                else:
                    lists_by_head[record_id] = [postings]
                    heapq.heappush(heap, record_id)
        lists_to_advance = []
        while (
            heap and len(lists_to_advance) + len(lists_by_head[heap[0]]) < min_overlap
        ):
            lists_to_advance += lists_by_head.pop(heapq.heappop(heap))
        if not heap:
            return counts
        target = heap[0]
        if not lists_to_advance:
            lists_to_advance = lists_by_head.pop(heapq.heappop(heap))
            counts[target] = len(lists_to_advance)
            target += 1


class InvertedIndex:
    """Maps each token to a sorted posting list of the records that contain it. Record ids are zero-based."""

    def __init__(self, tokens: np.ndarray, record_ids: np.ndarray, record_count: int):
        self._tokens, token_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._record_count, self._offsets = (
            record_count,
            arrays.lengths_to_offsets(self._lengths).tolist(),
        )
        self._postings = np.sort(token_ids * record_count + record_ids)
        self._records = (self._postings % record_count).tolist()

    def search(
        self, tokens: np.ndarray, min_overlap: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlaps of records in ``[start, stop)`` with at least ``min_overlap`` of the tokens."""
        positions = np.searchsorted(self._tokens, tokens, "right") - 1
        token_ids = positions[self._tokens[positions] == tokens]
        if len(token_ids) < min_overlap:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        token_ids = token_ids[np.argsort(-self._lengths[token_ids])]
        n_long_lists = min(
            int(
                min_overlap / (_PROBE_COST * math.log2(self._lengths[token_ids[0]]) + 1)
            ),
            min_overlap - 1,
        )

        short_lists = [
            self._records[self._offsets[token_id] : self._offsets[token_id + 1]]
            for token_id in token_ids[n_long_lists:]
        ]
        counts = merge_skip(short_lists, min_overlap - n_long_lists, start, stop)
        candidates = np.fromiter(counts, np.int64)
        overlaps = np.fromiter(counts.values(), np.int64)

        probe_keys = (
            np.sort(token_ids[:n_long_lists])[:, None] * self._record_count + candidates
        )
        overlaps += (
            self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            == probe_keys
        ).sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]
