"""Exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

1. A shingle unique to one document cannot contribute to an overlap. Each document is reduced to its set
   size and its shared shingles, rarest first. Documents with too few shared shingles cannot match.
2. Documents that are equivalent after this reduction, such as exact duplicates, are collapsed into one
   equivalence *class* with a member count.
3. Prefix filtering: matching classes share one of their rarest shingles (Chaudhuri, Ganti and Kaushik 2006).
   Each class is queried in one candidate block (``home``), which indexes all of its candidates.
4. Large blocks are split into *tiles* of bounded size. Each tile runs DivideSkip and returns only link counts
   and a spanning forest, so the pairs in a large cluster are never materialized as rows.
"""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pentaframe.llm import arrays
from pentaframe.llm.components import connected_components
from pentaframe.llm.divide_skip import InvertedIndex
from pentaframe.llm.key_counts import CountLookup, scan_with_key_counts
from pentaframe.llm.steps import join_skewed_aggregate, materialize
from pentaframe.llm.texts import Texts

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Approximate number of shingles on each side of a tile (query classes and indexed classes).
TILE_SHINGLES = 2**16


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum number of shingles each set must share with another to meet the threshold."""
    return (percent * sizes + 99) // 100


def _shingle_sets(
    documents: pa.RecordBatch, size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Texts.of(documents["text"]).lowered().words()
    is_shingle_start = words.remaining() >= np.repeat(
        np.minimum(words.counts(), size), words.counts()
    )
    return words.distinct(words.window_hashes(size), is_shingle_start)


def _reduce_sets(
    documents: pa.RecordBatch, count_of: CountLookup, size: int, percent: int
) -> list:
    shingles, offsets = _shingle_sets(documents, size)
    sizes = np.diff(offsets)
    counts = count_of(shingles)
    row_ids = arrays.segment_ids(offsets)
    n_shared = arrays.segment_sum(counts > 1, offsets)
    n_shared[n_shared < _min_overlap(sizes, percent)] = 0
    n_shared[documents["doc_id"].is_null().to_numpy(zero_copy_only=False)] = 0
    shared_indices = np.flatnonzero((counts > 1) & (n_shared > 0)[row_ids])
    shared = shingles[
        shared_indices[
            np.argsort(
                row_ids[shared_indices] << 32 | counts[shared_indices], kind="stable"
            )
        ]
    ].view(np.int64)
    shared_offsets = arrays.lengths_to_offsets(n_shared)

    def compute_class_key(
        doc_id: int, set_size: int, shared_shingles: np.ndarray
    ) -> bytes | None:
        """Hash the set size and shared shingles, adding the id if documents equal in both would not match."""
        meets_threshold = 100 * len(shared_shingles) >= percent * (
            2 * set_size - len(shared_shingles)
        )
        header = f"{set_size} {'' if meets_threshold else doc_id};".encode()
        return (
            hashlib.sha256(header + shared_shingles.tobytes()).digest()
            if len(shared_shingles)
            else None
        )

    shared_per_doc = (shared[start:stop] for start, stop in pairwise(shared_offsets))
    class_keys = list(
        map(
            compute_class_key,
            documents["doc_id"].to_pylist(),
            sizes.tolist(),
            shared_per_doc,
        )
    )
    prefix_lengths = n_shared - _min_overlap(sizes, percent) + 1
    return [
        documents["doc_id"],
        sizes,
        class_keys,
        arrays.to_list_array(shared, shared_offsets),
        prefix_lengths,
    ]


def _assign_candidate_blocks(classes_df: DataFrame) -> DataFrame:
    """Assign classes to the candidate blocks (``home``) that index them, with ``is_query`` set where they are queried.

    A class is queried in the block keyed by the minimum hash of the classes that share one of its prefix shingles.
    Classes sharing a frequent shingle thus map to very few blocks, and its posting list is never self-joined.
    """
    postings_df = classes_df.select(
        "doc_id", F.explode(F.slice("shared", 1, F.col("n_rarest"))).alias("shingle")
    )
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.min(F.xxhash64("doc_id")).alias("least"), F.count("*").alias("length")
    )
    shared_postings_df = join_skewed_aggregate(
        postings_df, shingle_stats_df.filter("length > 1").drop("length"), "shingle"
    )
    query_blocks_df = materialize(
        shared_postings_df.select(
            "doc_id",
            "shingle",
            F.min("least").over(Window.partitionBy("doc_id")).alias("own"),
        )
    )
    candidates_df = join_skewed_aggregate(
        query_blocks_df,
        query_blocks_df.select("shingle", F.col("own").alias("home")).distinct(),
        "shingle",
    )
    return candidates_df.select(
        "home", "doc_id", (F.col("home") == F.col("own")).alias("is_query")
    ).distinct()


def _assign_tiles(members_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Tile materialized block members so that each (query, class) pair in a block is in exactly one ``tile``."""

    def count_splits(shingle_count: Column) -> Column:
        return F.ceil(
            F.sum(F.least(shingle_count, F.lit(tile_shingles))) / tile_shingles
        )

    n_shared = F.size("shared")
    height = F.col("height")
    width = F.col("width")
    grid_sizes_df = members_df.groupBy("home").agg(
        count_splits(n_shared * F.col("is_query").cast("int")).alias("height"),
        count_splits(n_shared).alias("width"),
    )
    grid_row, grid_column = (
        F.pmod(F.xxhash64("doc_id"), dimension) for dimension in (height, width)
    )
    column_tiles = F.sequence(grid_column, height * width - 1, width)
    row_tiles = F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    tile = F.explode(
        F.when(F.col("is_query"), F.array_union(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
    )
    output_cols = {
        "is_query": F.col("is_query") & (F.floor(F.col("tile") / width) == grid_row),
        "is_indexed": F.col("tile") % width == grid_column,
        # Use a single composite key: grouping by both columns would keep a block's tiles in the task that joined them.
        "tile": F.concat_ws(":", "home", "tile"),
    }
    tiled_df = join_skewed_aggregate(members_df, grid_sizes_df, "home").withColumn(
        "tile", tile
    )
    return tiled_df.withColumns(output_cols).drop("home", "height", "width")


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parents[nodes]) != nodes).any():
        nodes = parent_nodes
    return nodes


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched class's union-find ``root`` and its number of matching documents within the tile.

    Classes are sorted by size and each query searches only the preceding ones, so every pair is found once.
    """
    tile = tile.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
    doc_ids, sizes, member_counts, is_query, is_indexed = (
        tile[name].to_numpy()
        for name in ("doc_id", "n_shingles", "members", "is_query", "is_indexed")
    )
    shared = tile["shared"].combine_chunks()
    shingles = shared.flatten().to_numpy()
    offsets = arrays.list_offsets(shared)
    record_ids = arrays.segment_ids(offsets)
    index = InvertedIndex(
        shingles[is_indexed[record_ids]],
        record_ids[is_indexed[record_ids]],
        len(doc_ids),
    )

    min_overlaps = _min_overlap(sizes, percent)
    candidate_starts = np.searchsorted(sizes, min_overlaps)
    n_indexed_before = arrays.lengths_to_offsets(is_indexed)
    link_counts = np.zeros(len(doc_ids), np.int64)
    parents = np.arange(len(doc_ids))
    for query in np.flatnonzero(
        is_query & (n_indexed_before[:-1] > n_indexed_before[candidate_starts])
    ).tolist():
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        candidates, overlaps = index.search(
            query_shingles,
            int(min_overlaps[query]),
            int(candidate_starts[query]),
            query,
        )
        matches = candidates[
            100 * overlaps >= percent * (sizes[query] + sizes[candidates] - overlaps)
        ]
        link_counts[matches] += member_counts[query]
        link_counts[query] += member_counts[matches].sum()
        roots = _find_roots(parents, np.append(matches, query))
        parents[roots] = parents[matches] = roots.min()
    matches = np.flatnonzero(link_counts)
    return pa.table(
        {
            "doc_id": doc_ids[matches],
            "root": doc_ids[_find_roots(parents, matches)],
            "links": link_counts[matches],
        }
    )


def _link_classes(classes_df: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for the members of each ``class`` in the materialized input."""
    sets_df = classes_df.select("doc_id", "n_shingles", "members", "shared")
    tiles_df = _assign_tiles(
        materialize(
            _assign_candidate_blocks(classes_df).join(sets_df.hint("merge"), "doc_id")
        ),
        tile_shingles,
    )
    schema = "doc_id bigint, root bigint, links bigint"
    forests_df = materialize(
        tiles_df.groupBy("tile").applyInArrow(
            lambda tile: _search_tile(tile, percent), schema
        )
    )
    components_df = connected_components(
        forests_df.select("doc_id", "root")
    ).withColumnRenamed("node", "doc_id")
    intra_class_links_df = classes_df.select(
        "doc_id", "class", (F.col("members") - 1).alias("links")
    )
    combined_df = intra_class_links_df.unionByName(
        forests_df, allowMissingColumns=True
    ).unionByName(components_df, allowMissingColumns=True)
    return combined_df.groupBy("doc_id").agg(
        F.max("class").alias("class"),
        F.coalesce(F.min("component"), "doc_id").alias("component_id"),
        F.sum("links").alias("n_links"),
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Find connected components of documents linked by a shingle Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle. Shingles are compared by 64-bit hash. Each output row has ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in its component) and ``n_links`` (the number of matching documents,
    including exact duplicates). ``tile_shingles`` bounds per-task memory and does not affect the result.

    Null or blank text has no shingles and no links, and long text is never truncated. Rows are deduplicated
    by id, keeping the lexicographically greatest text. Rows with a null id have no links and a null
    ``component_id``.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    sets_df = materialize(
        scan_with_key_counts(
            docs,
            lambda documents: _shingle_sets(documents, shingle_words)[0],
            partial(_reduce_sets, size=shingle_words, percent=percent),
            "doc_id bigint, n_shingles bigint, class binary, shared array<bigint>, n_rarest int",
        )
    )
    candidates_df = sets_df.filter(F.col("class").isNotNull())
    singletons_df = sets_df.filter(F.col("class").isNull())
    agg_exprs = (
        F.first(name).alias(name) for name in ("n_shingles", "shared", "n_rarest")
    )
    classes_df = candidates_df.groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("members"), *agg_exprs
    )
    linked_df = join_skewed_aggregate(
        candidates_df,
        _link_classes(materialize(classes_df), percent, tile_shingles).drop("doc_id"),
        "class",
    )
    unlinked_df = singletons_df.select(
        "doc_id",
        "n_shingles",
        F.col("doc_id").alias("component_id"),
        F.lit(0).alias("n_links"),
    )
    return linked_df.select(*unlinked_df.columns).union(unlinked_df)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep only the row with the minimum id in each component, preserving all columns.

    Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a null id or no words
    are never treated as near-duplicates.
    """
    components_df = jaccard_components(docs, shingle_words, percent)
    duplicate_ids_df = materialize(
        components_df.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    keyed_df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row.text").desc())
    )
    deduplicated_df = (
        keyed_df.join(duplicate_ids_df.hint("merge"), "doc_id", "left_anti")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated_df.select("row.*").union(docs.filter(F.col("doc_id").isNull()))
