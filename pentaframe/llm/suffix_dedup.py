"""Exact byte-level substring deduplication using blockwise suffix sorting (based on Lee et al. 2022).

Identical windows are adjacent in a suffix array. A corpus-wide suffix array would not fit in one task, so
suffixes are partitioned into buckets by *anchor* (minimizer): the short substring with the smallest hash
in their first window. Identical windows have the same anchor, so buckets can be sorted independently.
Consecutive suffixes usually share an anchor and are shuffled together as one *chunk* of text (the
``piece`` column). A chunk with a unique anchor has no duplicates and is dropped before the shuffle.
Chunks whose anchor is too frequent for one bucket are split again with a longer anchor, which
distinguishes them by the context around the frequent substring.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pentaframe.llm import arrays
from pentaframe.llm.difference_cover import CoverSample
from pentaframe.llm.key_counts import CountLookup, scan_with_key_counts
from pentaframe.llm.steps import materialize
from pentaframe.llm.texts import Texts, map_texts
from pentaframe.workspace import get_shuffle_partitions

WINDOW_BYTES = 100

# Skew threshold: an anchor with more occurrences than this would overload its bucket; see _split_skewed_anchors.
CROWD = 2048

_BUCKET_BYTES = 2**20
_PIECE_WINDOWS = 512
_PLACE_BITS = 16


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, up to the full window size.

    The first is about a third of a window: long enough to be rare, short enough to be shared by many windows.
    """
    return sorted(
        {max(length, 8) for length in (8 * (window // 24), 3 * window // 4, window)}
    )


def _select_anchors(
    data: np.ndarray, window: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position and the hash of the ``length``-byte substring at every position."""
    block_hashes = arrays.mix64(arrays.eight_byte_windows(data).copy())
    hashes = block_hashes[: len(data) - length + 1].copy()
    for offset in range(8, length, 8):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += block_hashes[min(offset, length - 8) :][: len(hashes)]
    pos_mask = np.uint64(2**_PLACE_BITS - 1)
    minima = hashes & ~pos_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    n_candidates = window - length + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & pos_mask).view(np.int64), hashes


def _split_into_chunks(texts: Texts, window: int, length: int) -> list[np.ndarray]:
    """Return each chunk's start offset, window count, anchor, and whether the anchor repeats within it."""
    results = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, np.uint64),
            np.zeros(0, bool),
        )
    ]
    start_limits = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    in_bounds = arrays.spans_to_mask(texts.offsets[:-1], start_limits, len(texts.data))
    stride = 2**_PLACE_BITS - window
    for base in range(0, len(texts.data) - window + 1, stride):
        positions, hashes = _select_anchors(
            texts.data[base : base + stride + window - 1], window, length
        )
        run_starts, lengths = arrays.run_starts_and_lengths(
            arrays.run_start_mask(positions, in_bounds[base : base + len(positions)])
        )
        anchors, is_valid = hashes[positions[run_starts]], in_bounds[base + run_starts]
        # In periodic text the anchor position advances every period, but its value stays the same.
        first_runs, sizes = arrays.run_starts_and_lengths(
            arrays.run_start_mask(anchors, is_valid)
        )
        chunk_indices = (
            run_starts - np.repeat(run_starts[first_runs], sizes)
        ) // _PIECE_WINDOWS
        first_runs, sizes = arrays.run_starts_and_lengths(
            arrays.run_start_mask(anchors, is_valid, chunk_indices)
        )
        columns = (
            base + run_starts[first_runs],
            np.add.reduceat(lengths, first_runs),
            arrays.mix64(anchors[first_runs]),
            sizes > 1,
        )
        results.append([column[is_valid[first_runs]] for column in columns])
    return [np.concatenate(parts) for parts in zip(*results)]


def _anchor_keys(documents: pa.RecordBatch, window: int, length: int) -> np.ndarray:
    _, _, anchors, repeats_in_chunk = _split_into_chunks(
        Texts.of(documents["text"]), window, length
    )
    return np.concatenate([anchors, anchors[repeats_in_chunk]])


def _shared_chunks(
    documents: pa.RecordBatch, count_of: CountLookup, window: int, length: int
) -> list:
    texts = Texts.of(documents["text"])
    starts, n_windows, anchors, _ = _split_into_chunks(texts, window, length)
    counts = count_of(anchors)
    starts, n_windows, anchors, counts = (
        column[counts > 1] for column in (starts, n_windows, anchors, counts)
    )
    row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    chunks = texts.cut(starts, n_windows + window - 1)
    return [
        documents["doc_id"].take(row_indices),
        starts - texts.offsets[row_indices],
        anchors.view(np.int64),
        counts,
        chunks,
    ]


def _duplicate_window_mask(
    pieces: Texts, n_windows: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier one. The chunks must be in corpus order."""
    positions = arrays.concat_ranges(pieces.offsets[:-1], n_windows)
    sample = CoverSample(pieces.data)
    is_duplicate = np.ones(len(positions), bool)
    for suffixes in sample.sorted_buckets(positions):
        differs = ~sample.agree(
            positions[suffixes[:-1]], positions[suffixes[1:]], window
        )
        is_duplicate[
            np.minimum.reduceat(suffixes, np.flatnonzero(np.append(True, differs)))
        ] = False
    return is_duplicate


def _find_bucket_repeats(bucket: pa.Table, window: int) -> pa.Table:
    """Find runs of duplicate windows in one bucket. Only the first occurrence of a chunk needs suffix sorting."""
    bucket = bucket.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    chunks = bucket["piece"].combine_chunks()
    n_windows = np.diff(Texts.of(chunks).offsets) - window + 1
    _, unique_rows = np.unique(
        chunks.dictionary_encode().indices.to_numpy(), return_index=True
    )
    duplicate_rows = np.delete(np.arange(len(chunks)), unique_rows)

    offsets = arrays.lengths_to_offsets(n_windows[unique_rows])
    is_duplicate = _duplicate_window_mask(
        Texts.of(chunks.take(unique_rows)), n_windows[unique_rows], window
    )
    run_starts, run_stops = arrays.mask_to_spans(is_duplicate, offsets)
    chunk_indices = np.searchsorted(offsets, run_starts, "right") - 1
    rows = np.concatenate([unique_rows[chunk_indices], duplicate_rows])
    starts = bucket["start"].to_numpy()[rows] + np.pad(
        run_starts - offsets[chunk_indices], (0, len(duplicate_rows))
    )
    lengths = np.concatenate([run_stops - run_starts, n_windows[duplicate_rows]])
    return pa.table(
        {
            "doc_id": bucket["doc_id"].take(rows),
            "start": starts,
            "stop": starts + lengths,
        }
    )


def _sorted_repeats(pieces: DataFrame, window: int) -> DataFrame:
    """Partition chunks into buckets of bounded size and return runs of duplicate windows with ``weight`` 1."""
    total_bytes = pieces.agg(F.sum(F.length("piece"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / _BUCKET_BYTES),
        get_shuffle_partitions(pieces.sparkSession),
    )
    bucketed = pieces.select(
        "doc_id", "start", "piece", F.pmod("anchor", F.lit(n_buckets)).alias("bucket")
    )
    schema = "doc_id bigint, start bigint, stop bigint"
    repeats = bucketed.groupBy("bucket").applyInArrow(
        lambda bucket: _find_bucket_repeats(bucket, window), schema
    )
    return repeats.withColumn("weight", F.lit(1))


def _chunk_documents(docs: DataFrame, window: int, length: int) -> DataFrame:
    """Split documents into chunks, keeping those whose ``length``-byte anchor occurs more than once in ``docs``."""
    return scan_with_key_counts(
        docs,
        partial(_anchor_keys, window=window, length=length),
        partial(_shared_chunks, window=window, length=length),
        "doc_id bigint, start bigint, anchor bigint, anchor_count int, piece binary",
    )


def _rechunk(pieces: DataFrame, window: int, length: int) -> DataFrame:
    """Apply :func:`_chunk_documents` to materialized chunks, each with a unique ``number``.

    Offsets remain relative to the original documents.
    """
    texts = pieces.select(F.col("number").alias("doc_id"), F.col("piece").alias("text"))
    subchunks = _chunk_documents(texts, window, length).withColumnsRenamed(
        {"doc_id": "number", "start": "shift"}
    )
    joined = subchunks.join(
        pieces.select("number", "doc_id", "start").hint("merge"), "number"
    )
    return joined.select(
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
        "anchor",
        "anchor_count",
        "piece",
    )


def _deduplicate_chunks(pieces: DataFrame) -> DataFrame:
    """Keep each chunk's first occurrence and assign it a unique id. Partial aggregation runs before the shuffle."""
    earliest = pieces.groupBy("piece").agg(
        F.min(F.struct("doc_id", "start", "anchor")).alias("at")
    )
    return materialize(
        earliest.select(
            "at.*", "piece", F.monotonically_increasing_id().alias("number")
        )
    )


def _split_skewed_anchors(
    docs: DataFrame, window: int, crowd: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the chunks to sort, with anchor skew removed, and weighted runs for the excluded duplicates.

    Chunks with skewed anchors are deduplicated whole: all get a weight of 1, then first occurrences get
    an offsetting -1 and are rechunked. The final anchor is the full window, so no skew remains after
    deduplication.
    """

    def to_weighted_runs(rows: DataFrame, weight: int) -> DataFrame:
        return rows.select(
            "doc_id",
            "start",
            F.col("start") + F.length("piece") - window + 1,
            F.lit(weight),
        )

    is_skewed = F.col("anchor_count") > crowd
    sortable = []
    runs = []
    unique_chunks = None
    for length in _anchor_lengths(window):
        chunked = (
            _chunk_documents(docs, window, length)
            if unique_chunks is None
            else _rechunk(unique_chunks, window, length)
        )
        chunks = materialize(chunked)
        sortable.append(chunks.filter(~is_skewed).drop("anchor_count"))
        unique_chunks = _deduplicate_chunks(chunks.filter(is_skewed))
        if unique_chunks.isEmpty():
            break
        runs += [
            to_weighted_runs(chunks.filter(is_skewed), 1),
            to_weighted_runs(unique_chunks, -1),
        ]
    return reduce(DataFrame.unionByName, sortable, unique_chunks.drop("number")), runs


def repeated_byte_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = CROWD
) -> DataFrame:
    """Return possibly overlapping byte ``spans`` for each ``doc_id`` that repeats an earlier window."""
    if not 8 <= window <= 2 ** (_PLACE_BITS - 1):
        raise ValueError(
            f"A window must have 8 to {2 ** (_PLACE_BITS - 1)} bytes, not {window}"
        )
    chunks, duplicate_runs = _split_skewed_anchors(
        docs.filter(F.col("doc_id").isNotNull()), window, crowd
    )
    runs = reduce(DataFrame.union, duplicate_runs, _sorted_repeats(chunks, window))

    # Each window's weights sum to 0 or 1, so deltas cancel where runs meet and otherwise alternate between +1 and -1.
    deltas = runs.select(
        "doc_id",
        F.stack(F.lit(2), "start", "weight", "stop", -F.col("weight")).alias(
            "start", "step"
        ),
    )
    deltas = (
        deltas.repartition("doc_id")
        .groupBy("doc_id", "start")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    stop = (
        F.lead("start").over(Window.partitionBy("doc_id").orderBy("start")) + window - 1
    )
    spans = deltas.withColumn("stop", stop).filter("step > 0")
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )


def _remove_repeated_spans(rows: pa.RecordBatch) -> list:
    texts = Texts.of(rows["text"])
    removal_mask = arrays.from_span_array(rows["spans"], texts.offsets)
    return [
        np.diff(texts.offsets),
        arrays.to_span_array(removal_mask, texts.offsets),
        texts.without(removal_mask),
    ]


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = CROWD
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also starts at an earlier position in the corpus.

    Positions are ordered by document id, then by offset. Each output row has ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` and the ``kept`` bytes, which may end partway through a multibyte character.
    Bytes are compared rather than hashes, so the result is exact regardless of the skew threshold ``crowd``.

    A null text is treated as empty, and texts are never truncated. Rows with a null id cannot be ordered
    and are left unchanged. Rows that share an id are treated as one document and are not deduplicated
    against each other: each gets the spans computed for the maximum of their texts.
    """
    spans = materialize(repeated_byte_spans(docs, window, crowd))
    joined = docs.select("doc_id", "text").join(spans.hint("merge"), "doc_id", "left")
    return map_texts(
        joined,
        _remove_repeated_spans,
        "n_bytes bigint, spans array<struct<start: int, stop: int>>, kept binary",
    )
