"""Parse pretrained word vectors, compute their statistics and build an embedding matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.arrays import bind, vector_norm
from pentaframe.functions.numbers import DECIMAL_NUMBER, is_finite
from pentaframe.functions.randomness import keyed_normal_vector
from pentaframe.operators.document_vectors import document_vectors
from pentaframe.workspace import get_parallelism

PRETRAINED_DIMS = 300


def parse_vector_lines(lines: DataFrame, dims: int = PRETRAINED_DIMS) -> DataFrame:
    """Parse each line into ``word`` and ``vector``; the vector is null unless it has ``dims`` finite values.

    Fields are delimited by single spaces. This is not CSV: quotes and commas are ordinary tokens.
    """
    line = F.col("line")
    raw_vector = F.slice(F.split(line, " "), 2, dims).cast("array<float>")
    finite_vector = bind(
        raw_vector,
        lambda v: F.when(is_finite(F.array_min(v)) & is_finite(F.array_max(v)), v),
    )
    is_well_formed = line.rlike(rf"\A[^ ]++(?: {DECIMAL_NUMBER}){{{dims}}}+\z")
    return lines.withColumns(
        {
            "word": F.substring_index(line, " ", 1),
            "vector": F.when(is_well_formed, finite_vector),
        }
    )


def get_latest_vectors(parsed: DataFrame) -> DataFrame:
    """Deduplicate by word, keeping the vector from the last valid line."""
    valid_line_no = F.when(F.col("vector").isNotNull(), F.col("line_no"))
    latest = parsed.groupBy("word").agg(
        F.max(valid_line_no).alias("line_no"),
        F.max_by("vector", valid_line_no).alias("vector"),
    )
    return latest.filter(F.col("line_no").isNotNull())


def embedding_stats(vectors: DataFrame) -> DataFrame:
    """Return one row with the word and dimension counts and the mean and standard deviation of all elements."""
    return vectors.select(F.posexplode("vector").alias("dim", "value")).agg(
        F.count_if(F.col("dim") == 0).alias("words"),
        (F.max("dim") + 1).alias("dims"),
        F.avg("value").alias("element_mean"),
        F.stddev_pop("value").alias("element_sd"),
    )


def embedding_matrix(
    vocabulary: DataFrame, vectors: DataFrame, seed: int, dims: int = PRETRAINED_DIMS
) -> DataFrame:
    """Build an embedding matrix with one ``vector`` per word id, including the padding id.

    Ids without a pretrained vector are randomly initialized with the pretrained mean and standard
    deviation. ``vectors`` is read twice, so pass a materialized DataFrame.
    """
    spark = vocabulary.sparkSession
    stats = embedding_stats(vectors).first()
    mean, stddev = (stats.element_mean, stats.element_sd) if stats.words else (0.0, 1.0)
    padding = spark.range(1).select(F.col("id").cast("int").alias("word_id"))
    padded_vocabulary = vocabulary.select("word_id", "word").unionByName(
        padding, allowMissingColumns=True
    )
    random_vector = keyed_normal_vector(seed, F.col("word_id"), dims, mean, stddev)
    return (
        padded_vocabulary.join(vectors.select("word", "vector"), "word", "left")
        .repartition(get_parallelism(spark), "word_id")
        .select(
            "word_id",
            "word",
            F.col("vector").isNotNull().alias("pretrained"),
            F.coalesce("vector", random_vector).alias("vector"),
        )
    )


def pool_sequences(
    sequences: DataFrame, key: str, matrix: DataFrame, dims: int
) -> DataFrame:
    """Add ``features``, the L2-normalized sum of the embeddings for ``word_ids``, excluding padding.

    ``matrix`` should be materialized.
    """
    words = sequences.select(
        key,
        F.struct("*").alias("_sequence"),
        F.array_remove("word_ids", 0).alias("words"),
    )
    averaged = document_vectors(
        words, key, matrix.select(F.col("word_id").alias("word"), "vector"), dims
    )
    norm = F.greatest(vector_norm(F.col("vector")), F.lit(1e-30))
    features = bind(
        norm,
        lambda divisor: F.transform(
            "vector", lambda value: (value / divisor).cast("float")
        ),
    )
    return averaged.select("_sequence.*", features.alias("features"))
