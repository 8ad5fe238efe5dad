"""Compute corpus-wide counts for each document's keys, such as hashed word n-grams.

A corpus has about as many keys as words, and most occur once. Shuffling one row per key would move many
times the corpus size, so keys are shuffled as arrays of short fingerprints instead:

1. Documents are hash-partitioned by id into blocks of bounded size, and keys are counted per block.
2. The partial counts are shuffled into buckets of bounded size and summed. Each key produces one entry
   per block regardless of its frequency, so hot keys do not skew the buckets.
3. Only totals greater than 1 are shuffled back to the blocks and cogrouped with the documents.

Keys with colliding fingerprints, about one in 3,000, are counted together. Counts are therefore never
underestimated and are consistent across documents, which makes them safe for pruning and ordering keys.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pentaframe.llm import arrays
from pentaframe.llm.texts import iter_batch_slices, with_binary_text
from pentaframe.workspace import get_shuffle_partitions

_BLOCK_BYTES = 8 * 2**20
_ROW_BYTES = 32

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


def _keys_to_slots(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit key to a slot with its bucket in the high 32 bits and its fingerprint in the low 32."""
    signed_keys = keys.view(np.int64)
    return ((signed_keys >> 32 & 0xFFFFFFFF) * n_buckets >> 32 << 32) | (
        signed_keys & 0xFFFFFFFF
    )


def _flatten_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened fingerprints and counts, along with the row offsets."""
    fingerprints, counts = (
        table[name].combine_chunks() for name in ("fingerprints", "counts")
    )
    return (
        fingerprints.flatten().to_numpy(),
        counts.flatten().to_numpy(),
        arrays.list_offsets(counts),
    )


def _iter_deduplicated_batches(block: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield batches of documents sorted and deduplicated by id, keeping the lexicographically greatest text."""
    order = pc.sort_indices(block, [("doc_id", "ascending"), ("text", "descending")])
    is_first = pc.not_equal(
        pc.pairwise_diff(block["doc_id"].take(order).combine_chunks()), 0
    ).fill_null(True)
    for batch in (
        block.select(["doc_id", "text"]).take(order.filter(is_first)).to_batches()
    ):
        yield from iter_batch_slices(batch)


def _count_block(
    block: pa.Table, extract_keys: KeyExtractor, n_buckets: int
) -> pa.Table:
    slots = np.concatenate(
        [
            _keys_to_slots(extract_keys(documents), n_buckets)
            for documents in _iter_deduplicated_batches(block)
        ]
    )
    slots.sort()
    starts, counts = arrays.run_starts_and_lengths(arrays.run_start_mask(slots))
    slots = slots[starts]
    bucket_starts, bucket_sizes = arrays.run_starts_and_lengths(
        arrays.run_start_mask(slots >> 32)
    )
    offsets = arrays.lengths_to_offsets(bucket_sizes)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": slots[bucket_starts] >> 32,
            "fingerprints": arrays.to_list_array(slots.astype(np.int32), offsets),
            "counts": arrays.to_list_array(counts.astype(np.int32), offsets),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    fingerprints, counts, offsets = _flatten_counts(bucket)
    codes = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    totals = (
        np.bincount(codes, counts)
        .clip(max=np.iinfo(np.int32).max)
        .astype(np.int32)[codes]
    )
    is_repeated = totals > 1
    sizes = arrays.segment_sum(is_repeated, offsets)
    list_arrays = [
        arrays.to_list_array(values[is_repeated], arrays.lengths_to_offsets(sizes))
        for values in (fingerprints, totals)
    ]
    return pa.table(
        [bucket["block"], bucket["bucket"], *list_arrays], names=bucket.column_names
    ).filter(sizes > 0)


def _build_count_lookup(totals: pa.Table, n_buckets: int) -> CountLookup:
    fingerprints, counts, offsets = _flatten_counts(totals)
    slots = np.repeat(
        totals["bucket"].to_numpy(), np.diff(offsets)
    ) << 32 | fingerprints.view(np.uint32)
    order = np.argsort(slots)
    slots, counts = slots[order], counts[order]
    # Most keys are absent from the totals, so prefilter with a bitmap to skip their binary search.
    mask = (1 << (16 * len(slots)).bit_length()) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[slots & mask] = True

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        query_slots = _keys_to_slots(keys, n_buckets)
        key_counts = np.ones(len(keys), np.int32)
        candidates = np.flatnonzero(bitmap[query_slots & mask])
        positions = np.searchsorted(slots, query_slots[candidates], "right") - 1
        key_counts[candidates] = np.where(
            slots[positions] == query_slots[candidates], counts[positions], 1
        )
        return key_counts

    return lookup_counts


def scan_with_key_counts(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    process_batch: Callable[[pa.RecordBatch, CountLookup], list],
    schema: str,
) -> DataFrame:
    """Count the uint64 keys from ``extract_keys`` across all documents, then run ``process_batch`` in a second pass.

    ``process_batch`` receives a batch of ``doc_id`` and ``text``, and a function that looks up the corpus-wide
    count of any key in that batch. It returns the columns of ``schema``, with any number of rows. Both passes
    read the texts from the same shuffle output.
    """
    docs = with_binary_text(docs.select(F.col("doc_id").cast("bigint"), "text"))
    total_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    n_partitions = max(
        math.ceil(total_bytes / _BLOCK_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    partition_hash = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    blocks = docs.withColumn(
        "block", F.pmod(partition_hash, F.lit(n_partitions))
    ).groupBy("block")
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        lookup_counts = _build_count_lookup(totals, n_partitions)
        result_batches = [
            pa.record_batch(
                process_batch(documents, lookup_counts), schema=result_schema
            )
            for documents in _iter_deduplicated_batches(block)
        ]
        return pa.Table.from_batches(result_batches, result_schema)

    counts_schema = (
        "block bigint, bucket bigint, fingerprints array<int>, counts array<int>"
    )
    partial_counts_df = blocks.applyInArrow(
        lambda block: _count_block(block, extract_keys, n_partitions), counts_schema
    )
    totals_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, counts_schema
    )
    return blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        process_block, schema
    )
