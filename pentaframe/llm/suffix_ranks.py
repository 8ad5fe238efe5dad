"""Incremental rank refinement by successive sort keys, as used in suffix sorting."""

import numpy as np

from pentaframe.llm import arrays


class Ranking:
    """Maintains the sort ``order`` of zero-indexed items by the keys seen so far.

    Tied items are contiguous, and their entry in ``ranks`` is the position of the first item in the group.
    Only tied items are re-sorted, so the cost scales with the amount of repetition (Larsson and Sadakane 2007).
    """

    def __init__(self, keys: np.ndarray):
        self.order = np.arange(len(keys))
        self.ranks = np.zeros(len(keys), np.int64)
        self._open_places = np.arange(len(keys))
        self._sort_tied(self.tied(), keys)

    def tied(self) -> np.ndarray:
        """Return the items that are still tied, in sort order."""
        return self.order[self._open_places]

    def refine(self, keys: np.ndarray) -> None:
        """Break ties using one additional key in ``[0, 2 ** 32)`` for each of the :meth:`tied` items."""
        items = self.tied()
        self._sort_tied(items, self.ranks[items] << 32 | keys)

    def ranks_at(self, items: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Return rank-based sort keys. Items at or past their end sort first, starting with the furthest past it."""
        return len(self.ranks) + np.where(
            items < ends, self.ranks.take(items, mode="clip"), ends - 1 - items
        )

    def _sort_tied(self, items: np.ndarray, keys: np.ndarray) -> None:
        sort_indices = np.argsort(keys)
        items = items[sort_indices]
        starts, sizes = arrays.run_starts_and_lengths(
            arrays.run_start_mask(keys[sort_indices])
        )
        self.order[self._open_places] = items
        self.ranks[items] = np.repeat(self._open_places[starts], sizes)
        self._open_places = self._open_places[np.repeat(sizes > 1, sizes)]
