"""Subword segmentation with DataFrame operations: a relational lattice and a Viterbi fold.

A word's substrings are exploded and joined to the piece table. The matches form the edges of its
lattice, and a fold over them tracks the best path to each position.

For a unigram model, the best path has the highest total score. BPE scores only encode the merge order,
so summing them would produce different ids from those the model was trained on. A BPE lattice is
therefore first pruned to the edges that the merge order allows, which leaves a single path for the fold.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pentaframe.llm.long_words import segment_long_word
from pentaframe.llm.piece_model import PieceModel
from pentaframe.llm.steps import materialize_as_parquet
from pentaframe.operators.arrow_batches import replace_columns
from pentaframe.workspace import settings, get_shuffle_partitions

# A fold is quadratic in the word length, so longer words are handled by ``long_words``.
MAX_FOLD_CHARACTERS = 128

# Characters per task, kept low enough to collect the lattices without falling back to sort-based aggregation.
_TASK_CHARACTERS = 100_000
_IN_MEMORY_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(_TASK_CHARACTERS)
}


def _piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    schema = StructType.fromDDL("text string, id int, cost float")
    rows = [
        {"text": text, "id": model.pieces[text][0], "cost": cost}
        for text, cost in model.costs.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Explode each row into one ``edge`` per piece in its ``word``. Unknown characters get an edge with a null id."""
    start, stop = F.col("start"), F.col("stop")
    substrings = (
        words.withColumn("stop", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(stop - model.longest_piece, F.lit(0)), stop - 1)
            ),
        )
        .withColumn("text", F.substring("word", start + 1, stop - start))
    )
    # Safe to broadcast: the piece table is the model's fixed-size vocabulary.
    matched = substrings.join(
        F.broadcast(_piece_table(words.sparkSession, model)), "text", "left"
    )
    edges = matched.where(F.col("id").isNotNull() | (stop - start == 1))
    return edges.select(
        *words.columns, F.struct("cost", start, stop, "id").alias("edge")
    )


def _apply_bpe_merges(edges: Column) -> Column:
    """Return the edges left after all BPE merges. ``edges`` must be sorted by cost, then by position.

    Edges are applied in that order: if both endpoints are still boundaries, those between them are removed.
    """

    def is_on_boundaries(boundaries: Column, edge: Column) -> Column:
        return boundaries[edge["start"]] & boundaries[edge["stop"]]

    def merge(boundaries: Column, edge: Column) -> Column:
        start, stop = edge["start"], edge["stop"]
        merged = F.transform(
            boundaries,
            lambda is_boundary, index: is_boundary
            & ((index <= start) | (index >= stop)),
        )
        return F.when(
            (stop - start > 1) & is_on_boundaries(boundaries, edge), merged
        ).otherwise(boundaries)

    initial_boundaries = F.array_repeat(F.lit(True), F.length("word") + 1)
    return F.aggregate(
        edges,
        initial_boundaries,
        merge,
        lambda boundaries: F.filter(
            edges, lambda edge: is_on_boundaries(boundaries, edge)
        ),
    )


def _edge_ids(edge: Column, first_byte_id: int) -> Column:
    encoded = F.encode(F.substring("word", edge["stop"], 1), "UTF-8")
    byte_ids = F.transform(
        F.sequence(F.lit(1), F.length(encoded)),
        lambda position: F.conv(F.hex(F.substring(encoded, position, 1)), 16, 10).cast(
            "int"
        )
        + first_byte_id,
    )
    return F.when(edge["id"].isNotNull(), F.array(edge["id"])).otherwise(byte_ids)


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Return the ids on the lowest-cost path. Entry ``i`` of the accumulator is the best path to position ``i``."""
    unknown_cost = F.lit(model.unknown_cost).cast("float")

    def compare_edges(left: Column, right: Column) -> Column:
        stop_diff = left["stop"] - right["stop"]
        return F.when(stop_diff == 0, left["start"] - right["start"]).otherwise(
            stop_diff
        )

    def relax(paths: Column, edge: Column) -> Column:
        prefix = paths[edge["start"]]
        path_cost = (prefix["total"] + F.coalesce(edge["cost"], unknown_cost)).alias(
            "total"
        )
        path = F.struct(
            path_cost,
            F.concat(prefix["ids"], _edge_ids(edge, model.first_byte_id)).alias("ids"),
        )
        # Positions at which no edge ends are padded with nulls.
        updated_paths = F.array_insert(
            F.slice(paths, 1, edge["stop"]), edge["stop"] + 1, path
        )
        return F.when(
            path_cost >= F.get(paths, edge["stop"])["total"], paths
        ).otherwise(updated_paths)

    initial_paths = F.array(F.struct(F.lit(0), F.array())).cast(
        "array<struct<total: float, ids: array<int>>>"
    )
    return F.aggregate(
        F.array_sort(edges, compare_edges),
        initial_paths,
        relax,
        lambda paths: F.element_at(paths, -1)["ids"],
    )


def _segment_in_spark(words: DataFrame, model: PieceModel) -> DataFrame:
    edges = F.sort_array(F.collect_list("edge")).alias("edges")
    lattices = lattice_edges(words, model).groupBy(*words.columns).agg(edges)
    allowed_edges = (
        _apply_bpe_merges(F.col("edges")) if model.is_bpe else F.col("edges")
    )
    return lattices.select(*words.columns, _viterbi(allowed_edges, model).alias("ids"))


def _segment_in_python(words: DataFrame, model: PieceModel) -> DataFrame:
    def segment(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                [segment_long_word(word, model) for word in batch["word"].to_pylist()],
                pa.list_(pa.int32()),
            )
        ]

    return replace_columns(words, [], "ids array<int>", segment)


def segment_words(
    words: DataFrame, model: PieceModel, max_fold_characters: int = MAX_FOLD_CHARACTERS
) -> DataFrame:
    """Add the piece ``ids`` of each ``word`` and materialize the result.

    ``words`` must be a materialized table of distinct, non-empty words. Words longer than
    ``max_fold_characters`` are segmented in Python instead of Spark, which does not affect the result.
    """
    spark = words.sparkSession
    length = F.length("word")
    is_short = length <= max_fold_characters
    character_counts = words.agg(
        F.sum(F.when(is_short, length)), F.sum(F.when(~is_short, length))
    ).first()
    n_short_partitions, n_long_partitions = (
        math.ceil((count or 1) / _TASK_CHARACTERS) for count in character_counts
    )
    # Repartition by word before exploding, so grouping the edges needs no further shuffle.
    short_words = words.where(is_short).repartition(
        max(n_short_partitions, get_shuffle_partitions(spark)), "word"
    )
    long_words = words.where(~is_short).repartition(n_long_partitions)
    with settings(spark, _IN_MEMORY_AGG_CONF):
        return materialize_as_parquet(
            _segment_in_spark(short_words, model).union(
                _segment_in_python(long_words, model)
            )
        )
