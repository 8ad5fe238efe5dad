"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen 2007).

For any two positions, there is a shift smaller than the period that maps both to sampled positions. Once
the sampled suffixes are ranked, two suffixes with a common prefix of at least one period can be ordered by
a single rank comparison, regardless of the prefix length. Only the sample and one bucket are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from pentaframe.llm import arrays
from pentaframe.llm.suffix_ranks import Ranking

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_BUCKET_SUFFIXES = 2**15


class CoverSample:
    """Ranks a text's sampled suffixes and uses those ranks to sort arbitrary suffixes."""

    def __init__(self, data: np.ndarray):
        self._chunks = arrays.eight_byte_windows(data, ">u8", overhang=3 * PERIOD)
        is_sampled = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
        is_sampled_after_shift = np.lib.stride_tricks.sliding_window_view(
            is_sampled, PERIOD
        )[:PERIOD]
        self._shifts = (
            is_sampled_after_shift[:, None] & is_sampled_after_shift[None, :]
        ).argmax(axis=2)
        self._seats = np.cumsum(is_sampled[:PERIOD]) - 1
        self._ranks = self._rank_sample(len(data))

    def _rank_by_one_period(self, positions: np.ndarray) -> Ranking:
        ranking = Ranking(self._chunks[positions].astype(np.uint64))
        for depth in range(8, PERIOD, 4):
            next_four_bytes = self._chunks[
                positions[ranking.tied()] + depth
            ] >> np.uint64(32)
            ranking.refine(next_four_bytes.astype(np.int64))
        return ranking

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sample by prefix doubling. Shifts are multiples of the period, so they stay within the sample."""
        positions = (np.arange(0, size + PERIOD, PERIOD)[:, None] + COVER).ravel()
        ranking = self._rank_by_one_period(positions)
        step = len(COVER)
        while len(tied := ranking.tied()):
            ranking.refine(ranking.ranks_at(tied + step, len(positions)))
            step *= 2
        return ranking.ranks

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, PERIOD)
        return self._ranks[periods * len(COVER) + self._seats[remainders]]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1 for each."""
        shifts = self._shifts[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shifts) - self._rank(right + shifts))

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by the first period, then break ties with a vectorized quicksort on the sample ranks."""
        ranking = self._rank_by_one_period(positions)
        rng = np.random.default_rng(0)
        while len(tied := ranking.tied()):
            starts, sizes = arrays.run_starts_and_lengths(
                arrays.run_start_mask(ranking.ranks[tied])
            )
            pivots = np.repeat(tied[starts + rng.integers(sizes)], sizes)
            ranking.refine(self._compare(positions[tied], positions[pivots]) + 1)
        return ranking.order

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = _BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array one bucket at a time, as indices into ``positions``.

        Suffixes with the same first eight bytes are always in the same bucket.
        """
        prefixes = self._chunks[positions].astype(np.uint64)
        splitters = np.sort(prefixes)[bucket_size::bucket_size]
        bucket_ids = np.searchsorted(splitters, prefixes)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            indices = np.flatnonzero(bucket_ids == bucket_id)
            yield indices[self._sort(positions[indices])]

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the suffix pairs with a common prefix of ``length`` bytes. Requires ``length >= 8``."""
        matching_indices = np.arange(len(left))
        for depth in [*range(0, length - 8, 8), length - 8]:
            matching_indices = matching_indices[
                self._chunks[left[matching_indices] + depth]
                == self._chunks[right[matching_indices] + depth]
            ]
        return np.bincount(matching_indices, minlength=len(left)) > 0
