"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list array.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def eight_byte_windows(
    data: np.ndarray, dtype: str = "<u8", overhang: int = 0
) -> np.ndarray:
    """Read a zero-padded 8-byte window as one number at each position in ``data`` and ``overhang`` more past the end."""
    padded = np.concatenate([data, np.zeros(overhang + 8, np.uint8)])
    return np.ndarray(len(data) + overhang, dtype, padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def segment_max(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment, or 0 for an empty segment."""
    maxima = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    maxima[non_empty] = np.maximum.reduceat(values, offsets[:-1][non_empty])
    return maxima


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of maximal runs of true values, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def spans_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true within any span. Spans may overlap and need not be sorted."""
    order = np.argsort(starts, kind="stable")
    bounds = np.maximum.accumulate(
        np.column_stack([starts[order], stops[order]]).ravel()
    )
    lengths = np.diff(bounds, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of Arrow lists into their flattened values, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert byte segments to an Arrow binary array."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_span_array(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow list per segment with the relative ``start`` and ``stop`` of each run of true values."""
    starts, stops = mask_to_spans(mask, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    segment_starts = offsets[segment_ids(span_offsets)]
    bounds = [
        (positions - segment_starts).astype(np.int32) for positions in (starts, stops)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "stop"]), span_offsets
    )


def from_span_array(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert spans to a mask, inverting :func:`to_span_array`. Spans are clipped to the end of their segment."""
    seg_ids = segment_ids(list_offsets(spans))
    flat = spans.flatten()
    starts, stops = (
        np.minimum(offsets[seg_ids] + flat.field(name).to_numpy(), offsets[seg_ids + 1])
        for name in ("start", "stop")
    )
    return spans_to_mask(starts, stops, offsets[-1])
