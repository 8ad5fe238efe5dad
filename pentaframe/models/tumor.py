"""Tumor classification from tissue scan features."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.models.examples import (
    MAX_ITERATIONS,
    fit_classifier,
    materialize_for_fit,
    with_probabilities,
)
from pentaframe.sources import folders
from pentaframe.sources.output import OutputFolder

HIDDEN_UNITS = (256, 128)

# An MLP costs far more per row than a linear model, so fewer rows justify the overhead of a task.
_ROWS_PER_TASK = 400


def _with_vector(scans: DataFrame) -> DataFrame:
    return scans.withColumn("features", array_to_vector(F.col("features")))


@dataclass(frozen=True)
class TumorModel:
    """A multilayer perceptron with two hidden layers, trained on standardized features."""

    classifier: PipelineModel

    @classmethod
    def fit(
        cls, scans: DataFrame, seed: int, iterations: int = MAX_ITERATIONS
    ) -> "TumorModel":
        """Fit on scans with ``features`` and ``class_index``."""
        labelled_df = _with_vector(scans).select(
            "features", F.col("class_index").alias("label")
        )
        examples = materialize_for_fit(labelled_df, _ROWS_PER_TASK)
        num_features = max((len(row.features) for row in examples.head(1)), default=1)
        scaler = StandardScaler(
            inputCol="features", outputCol="standardized", withMean=True
        )
        mlp = MultilayerPerceptronClassifier(
            featuresCol="standardized",
            layers=[num_features, *HIDDEN_UNITS, 2],
            maxIter=iterations,
            seed=seed,
        )
        return cls(fit_classifier([scaler, mlp], examples, classes=2))

    def score(self, scans: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the probability of a tumor."""
        scored_df = with_probabilities(_with_vector(scans), self.classifier)
        return scored_df.select(
            *scans.drop("features").columns, F.col("probabilities")[1].alias("score")
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the model to a folder."""
        folder.write_model(self.classifier, "classifier")

    @classmethod
    def load(cls, path: str) -> "TumorModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(folders.join(path, "classifier")))
