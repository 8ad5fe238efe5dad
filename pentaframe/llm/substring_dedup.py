"""Deduplicate passages across documents using a compacted word-level De Bruijn graph.

Each window of ``k`` words is an edge from the node for its first ``k - 1`` words to the node for its last
``k - 1``. Only edges found in multiple documents are used, and each consecutive run of them in a document
is a *walk* through the graph. A *junction* is a node where walks branch, merge, start or end. Splitting
every walk at the junctions (Minkin, Pham and Medvedev 2017) yields *unitigs*: paths that occur in full
wherever any of their edges occurs. A passage of any length then needs just one comparison with its
first occurrence.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.llm import arrays
from pentaframe.llm.key_counts import CountLookup, scan_with_key_counts
from pentaframe.llm.steps import join_skewed_aggregate, materialize
from pentaframe.llm.texts import Texts, map_texts

WINDOW_WORDS = 13

_POSITION_COLUMNS = ["doc_id", "start"]


def _edge_keys(documents: pa.RecordBatch, k: int) -> np.ndarray:
    words = Texts.of(documents["text"]).words()
    edges, _ = words.distinct(words.window_hashes(k), words.remaining() >= k)
    return edges


def _extract_walks(documents: pa.RecordBatch, count_of: CountLookup, k: int) -> list:
    words = Texts.of(documents["text"]).words()
    is_shared = (words.remaining() >= k) & (count_of(words.window_hashes(k)) > 1)
    starts, stops = arrays.mask_to_spans(is_shared, words.offsets)
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    lengths = stops - starts + k - 1
    paths = words.joined(arrays.concat_ranges(starts, lengths), lengths)
    return [
        documents["doc_id"].take(row_indices),
        starts - words.offsets[row_indices],
        lengths,
        paths,
    ]


def _with_first_occurrence(paths: DataFrame) -> DataFrame:
    """Add a ``source`` column with the ``doc_id`` and ``start`` of each path's first occurrence.

    The graph is built from short hashes, but paths are matched here by the SHA-256 of their text,
    so a hash collision in the graph cannot cause text to be removed.
    """
    hashed = paths.withColumn("digest", F.unhex(F.sha2("path", 256)))
    first_occurrences = hashed.groupBy("digest").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("source")
    )
    return join_skewed_aggregate(hashed, first_occurrences, "digest").drop("digest")


def _with_words(walks: DataFrame) -> DataFrame:
    return walks.withColumn("words", F.split(F.decode("path", "ISO-8859-1"), " "))


def _node_visits(walks: DataFrame, k: int) -> DataFrame:
    """Return one row per ``node`` in each walk. ``way`` hashes its in- and out-edges and is null at endpoints."""
    words = F.col("words")
    step = F.col("step")
    last_step = F.size("words") - (k - 1)
    edge_pair = F.when(
        (step > 0) & (step < last_step),
        F.xxhash64(words[step - 1], words[step + (k - 1)]),
    )
    steps = _with_words(walks).withColumn(
        "step", F.explode(F.sequence(F.lit(0), last_step))
    )
    return steps.select(
        *_POSITION_COLUMNS,
        step,
        F.xxhash64(F.slice(words, step + 1, k - 1)).alias("node"),
        edge_pair.alias("way"),
    )


def split_into_unitigs(walks: DataFrame, k: int) -> DataFrame:
    """Split materialized walks (``doc_id``, ``start``, ``length`` in words, ``path``) into non-branching paths."""
    visits = _node_visits(walks, k)
    is_junction = F.bool_or(F.col("way").isNull()) | (F.min("way") != F.max("way"))
    junctions = (
        visits.groupBy("node")
        .agg(is_junction.alias("is_junction"))
        .filter("is_junction")
        .select("node")
    )
    junction_visits = join_skewed_aggregate(visits, junctions, "node", "left_semi")
    split_points = junction_visits.groupBy(*_POSITION_COLUMNS).agg(
        F.sort_array(F.collect_list("step")).alias("cuts")
    )

    unitig_index = F.explode(F.sequence(F.lit(1), F.size("cuts") - 1))
    unitigs = _with_words(
        walks.join(split_points.hint("merge"), _POSITION_COLUMNS)
    ).withColumn("part", unitig_index)
    offset = F.col("cuts")[F.col("part") - 1]
    length = F.col("cuts")[F.col("part")] - offset + (k - 1)
    path = F.array_join(F.slice("words", offset + 1, length), " ")
    return unitigs.select(
        "doc_id",
        (F.col("start") + offset).alias("start"),
        length.alias("length"),
        path.alias("path"),
    )


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each repeated path's ``doc_id``, ``start`` and ``stop`` word offsets, and first occurrence."""
    if window < 2:
        raise ValueError(f"A window must have at least 2 words, not {window}")
    walks = scan_with_key_counts(
        docs.filter(F.col("doc_id").isNotNull()),
        partial(_edge_keys, k=window),
        partial(_extract_walks, k=window),
        "doc_id bigint, start int, length int, path binary",
    )
    # Exact duplicates of earlier walks (e.g. from copied documents) add nothing to the graph and skip compaction.
    walks = materialize(_with_first_occurrence(materialize(walks)))
    is_duplicate = F.col("source.doc_id") < F.col("doc_id")
    unitigs = _with_first_occurrence(
        materialize(split_into_unitigs(walks.filter(~is_duplicate), window))
    )
    duplicates = (
        walks.drop("path").unionByName(unitigs.drop("path")).filter(is_duplicate)
    )
    return duplicates.select(
        *_POSITION_COLUMNS,
        (F.col("start") + F.col("length")).alias("stop"),
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.start").alias("source_start"),
    )


def _remove_repeated_passages(rows: pa.RecordBatch) -> list:
    words = Texts.of(rows["text"]).words()
    removal_mask = arrays.from_span_array(rows["spans"], words.offsets)
    n_removed = arrays.segment_sum(removal_mask, words.offsets)
    deduplicated = words.joined(~removal_mask, words.counts() - n_removed)
    return [
        words.counts(),
        n_removed,
        arrays.to_span_array(removal_mask, words.offsets),
        deduplicated,
    ]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace. Each output row has ``doc_id``, ``n_words``, ``n_removed``,
    the maximal removed ``spans`` as word offsets, and the ``kept`` words joined by single spaces.

    A null text has no words, and texts are never truncated. Rows with a null id cannot be ordered and
    keep all their words. Rows that share an id are treated as one document and are not deduplicated
    against each other: each gets the spans computed for the maximum of their texts.
    """
    passages = repeated_passages(docs, window)
    spans = materialize(
        passages.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "stop")).alias("spans")
        )
    )
    joined = docs.select("doc_id", "text").join(spans.hint("merge"), "doc_id", "left")
    added_schema = "n_words bigint, n_removed bigint, spans array<struct<start: int, stop: int>>, kept binary"
    return map_texts(joined, _remove_repeated_passages, added_schema).withColumn(
        "kept", F.col("kept").cast("string")
    )
