"""Detect and remove benchmark contamination by streaming documents through a suffix automaton."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.llm import arrays
from pentaframe.llm.steps import (
    join_skewed_aggregate,
    unpack_rows,
    row_key,
    materialize,
    pack_row,
)
from pentaframe.llm.suffix_automaton import SuffixAutomaton
from pentaframe.llm.texts import ALPHANUMERIC, Texts, Words, map_texts, with_binary_text

WINDOW_WORDS = 13
COVERAGE_PERCENT = 5

# Approximate amount of benchmark text per automaton. The automaton uses about 10x this much memory in
# every task, and 100x during construction.
SHARD_BYTES = 4 * 2**20

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_FINDINGS_SCHEMA = f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>, longest_match int, cleaned binary"
_BIGRAM_HASH_BITS = np.uint64(22)


def _normalized_words(texts: pa.Array) -> Words:
    return Texts.of(texts).lowered().words(ALPHANUMERIC)


def _bigram_hashes(tokens: np.ndarray) -> np.ndarray:
    """Return a short hash for each pair of adjacent tokens."""
    tokens_u64 = tokens.astype(np.uint64)
    return (
        (tokens_u64[:-1] << np.uint64(32) ^ tokens_u64[1:]) * arrays.GOLDEN_RATIO_64
        >> np.uint64(64) - _BIGRAM_HASH_BITS
    ).view(np.int64)


class _BenchmarkMatcher:
    """Matches documents against one benchmark shard, using a suffix automaton over the shard's vocabulary."""

    def __init__(self, items: pa.Table, window: int):
        words = _normalized_words(items["text"].combine_chunks())
        encoded = words.spelled().dictionary_encode()
        tokens = encoded.indices.to_numpy()
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            [
                item_tokens.tolist()
                for item_tokens in np.split(tokens, words.offsets[1:-1])
            ],
            window,
        )
        self._is_pair = np.zeros(2 ** int(_BIGRAM_HASH_BITS), bool)
        self._is_pair[_bigram_hashes(tokens)] = True
        # Length of the shortest window containing each token. The last entry is for out-of-vocabulary words.
        self._shortest = np.full(len(self._vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(
            self._shortest,
            tokens,
            np.repeat(np.minimum(words.counts(), window), words.counts()),
        )

    def _stretches(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Split at bigrams that occur in no item and return ``(start, length)`` for runs long enough to match."""
        is_run_start = np.ones(len(tokens) + 1, bool)
        is_run_start[1:-1] = ~self._is_pair[_bigram_hashes(tokens)]
        is_run_start[offsets] = True
        starts, lengths = arrays.run_starts_and_lengths(is_run_start[:-1])
        is_candidate = lengths >= np.minimum.reduceat(self._shortest[tokens], starts)
        return zip(starts[is_candidate].tolist(), lengths[is_candidate].tolist())

    def findings(self, batch: pa.RecordBatch) -> list:
        """Return the ``_FINDINGS_SCHEMA`` columns, merging in the input ``spans``, ``item_ids`` and ``longest_match``."""
        words = _normalized_words(batch["text"])
        tokens = (
            pc.index_in(words.spelled(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        is_hit = arrays.from_span_array(batch["spans"], words.offsets)
        matched_item_ids = [
            set(previous_ids or ()) for previous_ids in batch["item_ids"].to_pylist()
        ]
        longest_matches = batch["longest_match"].fill_null(0).to_pylist()
        for run_start, run_length in self._stretches(tokens, words.offsets):
            row = np.searchsorted(words.offsets, run_start, "right") - 1
            for start, stop, match_length, item_index in self._automaton.windows_in(
                tokens[run_start : run_start + run_length].tolist()
            ):
                is_hit[run_start + start : run_start + stop] = True
                matched_item_ids[row].add(self._item_ids[item_index])
                longest_matches[row] = max(longest_matches[row], match_length)

        texts = Texts.of(batch["text"])
        n_hit = arrays.segment_sum(is_hit, words.offsets)
        span_starts, span_stops = arrays.mask_to_spans(is_hit, words.offsets)
        cleaned = texts.without(
            arrays.spans_to_mask(
                words.starts[span_starts], words.stops[span_stops - 1], len(texts.data)
            )
        )
        return [
            words.counts(),
            n_hit,
            arrays.to_span_array(is_hit, words.offsets),
            pa.array(
                [sorted(item_ids - {None}) for item_ids in matched_item_ids],
                pa.list_(pa.string()),
            ),
            pa.array(longest_matches, pa.int32()),
            pc.if_else(n_hit > 0, cleaned, None),
        ]


def _scan_for_contamination(
    docs: DataFrame,
    passthrough_cols: list,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    """Return ``passthrough_cols`` and the contamination findings for every row.

    The corpus is scanned once per benchmark shard. Earlier scans materialize only their hits, which are
    merged into the final scan. With a single shard, the corpus is not shuffled.
    """
    items_df = with_binary_text(
        benchmark.select(F.col("item_id").cast("string"), "text")
    ).distinct()
    n_shards = max(
        math.ceil(
            (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / shard_bytes
        ),
        1,
    )
    column_types = {
        "spans": _SPANS_TYPE,
        "item_ids": "array<string>",
        "longest_match": "int",
    }
    null_cols = [
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]

    def scan_shard(df: DataFrame, shard: int) -> DataFrame:
        matcher = _BenchmarkMatcher(
            items_df.filter(
                F.pmod(F.xxhash64("*"), F.lit(n_shards)) == shard
            ).toArrow(),
            window,
        )
        return map_texts(df, matcher.findings, _FINDINGS_SCHEMA)

    if n_shards == 1:
        return scan_shard(docs.select(*passthrough_cols, "text", *null_cols), 0)
    hits_df = docs.select(row_key(), *null_cols).limit(0)
    for shard in range(1, n_shards):
        findings_df = scan_shard(docs.select(row_key(), "text", *null_cols), shard)
        hits_df = hits_df.union(
            materialize(findings_df.filter("n_hit > 0").select(*hits_df.columns))
        )
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    previous_hits_df = hits_df.groupBy("row_key").agg(
        *agg_exprs, F.max("longest_match").alias("longest_match")
    )
    return scan_shard(
        join_skewed_aggregate(
            docs.select(*passthrough_cols, row_key(), "text"),
            previous_hits_df,
            "row_key",
            "left",
        ).drop("row_key"),
        0,
    )


def _with_contamination_flags(
    findings_df: DataFrame, coverage_percent: int
) -> DataFrame:
    meets_threshold = 100 * F.col("n_hit") >= coverage_percent * F.col("n_words")
    output_cols = {
        "cleaned": F.col("cleaned").cast("string"),
        "contaminated": (F.col("n_hit") > 0) & meets_threshold,
    }
    return findings_df.withColumns(output_cols)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_percent: int = COVERAGE_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find spans that match ``window`` consecutive words of a benchmark item, or an entire shorter item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each output row has
    ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), the matched ``spans``, the sorted
    ``item_ids``, ``longest_match``, ``cleaned`` (the text with the spans removed, or null if nothing matched)
    and ``contaminated`` (true if matches cover at least ``coverage_percent`` of the words).

    Rows are evaluated independently and in full, so duplicate rows and null ids are preserved. Null text
    has no words. Items without words never match; items with a null ``item_id`` match but are not listed.
    """
    return _with_contamination_flags(
        _scan_for_contamination(docs, ["doc_id"], benchmark, window, shard_bytes),
        coverage_percent,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_percent: int = COVERAGE_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and remove matched spans from the remaining rows."""
    flagged_df = _with_contamination_flags(
        _scan_for_contamination(docs, [pack_row()], benchmark, window, shard_bytes),
        coverage_percent,
    )
    return unpack_rows(
        flagged_df.filter(~F.col("contaminated")), F.coalesce("cleaned", "row.text")
    )
