"""Jobs that train word vectors and star rating models on review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.models.examples import MAX_ITERATIONS
from pentaframe.models.star_rating import StarRatingModel
from pentaframe.models.word_vectors import LEARNED_DIMS, learn_word_vectors
from pentaframe.operators.holdout import with_test_metrics
from pentaframe.operators.metrics import build_accuracy_report
from pentaframe.operators.restaurants import (
    deduplicate_reviews,
    is_rated,
    flag_restaurant_reviews,
    filter_restaurant_reviews,
)
from pentaframe.operators.sampling import TRAIN, in_split, random_split
from pentaframe.plans.review_text import REVIEW_SEED, read_tokenized_reviews
from pentaframe.sources.catalog import read_table
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint


def review_word_vectors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    dims: int = LEARNED_DIMS,
    seed: int = REVIEW_SEED,
) -> DataFrame:
    """Train vectors for frequent review words and return one row per word and dimension. Writes ``word_vectors``."""
    documents = checkpoint(read_tokenized_reviews(spark, input_dir).select("words"))
    vectors = learn_word_vectors(documents, seed, dims)
    saved_vectors = OutputFolder(spark, output_dir).write_table(vectors, "word_vectors")
    return saved_vectors.select(
        "word",
        F.posexplode(F.col("vector").cast("array<double>")).alias("dim", "weight"),
    )


def _read_labelled_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all reviews and add a ``label`` from 0 to 4, or null for unrated reviews."""
    label = F.when(is_rated(), F.col("stars") - 1).cast("int").alias("label")
    return read_table(spark, input_dir, "reviews").select(
        "review_id", "business_id", "text", label
    )


def review_star_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = MAX_ITERATIONS,
    seed: int = REVIEW_SEED,
) -> DataFrame:
    """Train and evaluate a star rating classifier on restaurant reviews using an 80/20 train/test split.

    Writes ``predictions`` and ``accuracy``, which compares each split's accuracy to a majority-class baseline.
    """
    output = OutputFolder(spark, output_dir)
    rated_reviews = _read_labelled_reviews(spark, input_dir).dropna(subset="label")
    reviews = filter_restaurant_reviews(
        rated_reviews, read_table(spark, input_dir, "businesses")
    ).drop("business_id")
    reviews = random_split(reviews, "review_id", seed)
    _, predictions = StarRatingModel.fit_and_predict(
        reviews, in_split(TRAIN), seed, iterations
    )
    predictions = output.write_table(predictions, "predictions")
    report = output.write_table(
        build_accuracy_report(predictions, ["split"]), "accuracy"
    )
    return with_test_metrics(predictions.drop("probability"), report, "accuracy")


def review_star_batch_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    iterations: int = MAX_ITERATIONS,
    seed: int = REVIEW_SEED,
) -> DataFrame:
    """Predict star ratings for all reviews, including unrated ones, with a saved model. Writes ``scored_reviews``.

    If ``model_dir`` is omitted, a model is first fitted on all rated restaurant reviews and saved to ``model``.
    The ``trained_on`` column flags those reviews.
    """
    output = OutputFolder(spark, output_dir)
    businesses = read_table(spark, input_dir, "businesses")
    flagged_reviews = flag_restaurant_reviews(
        _read_labelled_reviews(spark, input_dir), businesses
    )
    trained_on = (F.col("of_restaurant") & F.col("label").isNotNull()).alias(
        "trained_on"
    )
    reviews = deduplicate_reviews(
        flagged_reviews.select("review_id", "text", "label", trained_on)
    )
    if model_dir is None:
        reviews = checkpoint(reviews)
        model_dir = output.path("model")
        StarRatingModel.fit(reviews.filter("trained_on"), seed, iterations).save(
            output.subfolder("model")
        )
    scored = StarRatingModel.load(spark, model_dir).predict(reviews.drop("label"))
    predicted_stars = (F.col("predicted") + 1).alias("predicted_stars")
    return output.write_table(
        scored.select("review_id", "trained_on", predicted_stars, "probability"),
        "scored_reviews",
    )


JOBS = (review_word_vectors, review_star_model, review_star_batch_scoring)
