"""Star rating prediction from review text."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pentaframe.models.examples import (
    MAX_ITERATIONS,
    fit_classifier,
    materialize_for_fit,
    with_probabilities,
)
from pentaframe.models.word_vectors import LEARNED_DIMS, learn_word_vectors
from pentaframe.operators.document_vectors import document_vectors
from pentaframe.operators.restaurants import STAR_RATINGS
from pentaframe.operators.review_text import build_text_pipeline
from pentaframe.sources import folders
from pentaframe.sources.output import OutputFolder
from pentaframe.workspace import checkpoint


def _with_text_vector(documents: DataFrame, word_vectors: DataFrame) -> DataFrame:
    vectorized_df = document_vectors(documents, "review_id", word_vectors, LEARNED_DIMS)
    # Cast to single precision to drop the low-order digits, which depend on summation order.
    vector = array_to_vector(F.col("vector").cast("array<float>")).alias("text_vector")
    return vectorized_df.select(*documents.drop("words").columns, vector)


def _tokenize_reviews(reviews: DataFrame, text_pipeline: PipelineModel) -> DataFrame:
    return text_pipeline.transform(reviews).select(
        *reviews.drop("text").columns, "words"
    )


@dataclass(frozen=True)
class StarRatingModel:
    """Text preprocessing, learned word vectors, and a multinomial logistic regression on each review's mean vector."""

    preparation: PipelineModel
    word_vectors: DataFrame
    classifier: PipelineModel

    @classmethod
    def fit(
        cls, reviews: DataFrame, seed: int, iterations: int = MAX_ITERATIONS
    ) -> "StarRatingModel":
        """Fit on deduplicated reviews with ``text`` and ``label`` (the star rating minus 1)."""
        model, _ = cls.fit_and_predict(reviews, F.lit(True), seed, iterations)
        return model

    @classmethod
    def fit_and_predict(
        cls,
        reviews: DataFrame,
        is_training: Column,
        seed: int,
        iterations: int = MAX_ITERATIONS,
    ) -> tuple["StarRatingModel", DataFrame]:
        """Fit on the ``is_training`` rows and predict for all rows, tokenizing and vectorizing each review only once."""
        text_pipeline = build_text_pipeline()
        documents = checkpoint(_tokenize_reviews(reviews, text_pipeline))
        word_vectors = learn_word_vectors(documents.filter(is_training), seed)
        vectorized_df = materialize_for_fit(_with_text_vector(documents, word_vectors))
        regression = LogisticRegression(
            family="multinomial", fitIntercept=False, regParam=0.0, maxIter=iterations
        )
        stages = [RFormula(formula="label ~ text_vector"), regression]
        model = cls(
            text_pipeline,
            word_vectors,
            fit_classifier(
                stages, vectorized_df.filter(is_training), len(STAR_RATINGS)
            ),
        )
        return model, model._classify(vectorized_df)

    def _classify(self, vectorized_df: DataFrame) -> DataFrame:
        max_probability = F.array_max("probabilities")
        return with_probabilities(vectorized_df, self.classifier).select(
            *vectorized_df.drop("text_vector").columns,
            (F.array_position("probabilities", max_probability) - 1)
            .cast("int")
            .alias("predicted"),
            max_probability.alias("probability"),
        )

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Replace the ``text`` of deduplicated reviews with the ``predicted`` label and its ``probability``."""
        return self._classify(
            _with_text_vector(
                _tokenize_reviews(reviews, self.preparation), self.word_vectors
            )
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the text pipeline, word vectors and classifier to a folder."""
        folder.write_model(self.preparation, "preparation")
        folder.write_table(self.word_vectors, "word_vectors")
        folder.write_model(self.classifier, "classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StarRatingModel":
        """Load a model written by :meth:`save`."""
        return cls(
            PipelineModel.load(folders.join(path, "preparation")),
            spark.read.schema("word string, vector array<float>").parquet(
                folders.join(path, "word_vectors")
            ),
            PipelineModel.load(folders.join(path, "classifier")),
        )
