"""A linear model that estimates the value of a move from the player's resulting position."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pentaframe.functions.game import BOARD_SIZES, destination, point_distances
from pentaframe.models.examples import constant_model, label_range, materialize_for_fit
from pentaframe.sources import folders
from pentaframe.sources.output import OutputFolder

# A monster closer than this is on an adjacent square (including diagonals) and can attack next turn.
_PROXIMITY_SCALE = 1.5

_REG_PARAM = 1e-6


def _extract_points(start: int, count: int) -> Column:
    """Extract ``count`` coordinate pairs from the flattened state ``features``, beginning at pair ``start``."""
    return F.array(
        *(
            F.slice("features", 2 * index + 1, 2)
            for index in range(start, start + count)
        )
    )


def _with_move_features(moves: DataFrame) -> DataFrame:
    """Add ``move_features``, derived from the player's distances to monsters and diamonds after the move."""
    board, offset = {}, 1
    for name, count in BOARD_SIZES.items():
        board[name], offset = _extract_points(offset, count), offset + count
    next_position = destination(
        _extract_points(0, 1)[0], F.col("action_taken"), board["walls"]
    )
    distance_cols = {
        f"_{name}": point_distances(F.col("_reached"), board[name])
        for name in ("monsters", "diamonds")
    }

    features = [F.array_max("_monsters")]
    for min_dist in map(F.array_min, distance_cols):
        features += [
            min_dist,
            1 / (1 + min_dist),
            (min_dist == 0).cast("double"),
            (min_dist < _PROXIMITY_SCALE).cast("double"),
        ]
    distances_df = moves.withColumn("_reached", next_position).withColumns(
        distance_cols
    )
    return distances_df.select(
        *moves.columns, array_to_vector(F.array(*features)).alias("move_features")
    )


@dataclass(frozen=True)
class MoveValueModel:
    """Linear regression on state-action features, solved in one pass using the normal equations."""

    regression: PipelineModel

    @classmethod
    def fit(cls, moves: DataFrame) -> "MoveValueModel":
        """Fit on moves with state ``features``, ``action_taken`` and ``target``. With no training rows, the model predicts 0."""
        examples = materialize_for_fit(
            _with_move_features(moves).select(
                "move_features", F.col("target").alias("label")
            )
        )
        min_label, max_label = label_range(examples)
        if min_label == max_label:
            return cls(constant_model("predicted", f"{min_label or 0.0}D"))
        regression = LinearRegression(
            featuresCol="move_features",
            predictionCol="predicted",
            regParam=_REG_PARAM,
            solver="normal",
        )
        return cls(Pipeline(stages=[regression]).fit(examples))

    def predict(self, moves: DataFrame) -> DataFrame:
        """Add the ``predicted`` value of each move."""
        return self.regression.transform(_with_move_features(moves)).drop(
            "move_features"
        )

    def save(self, folder: OutputFolder) -> None:
        """Save the model to a folder."""
        folder.write_model(self.regression, "regression")

    @classmethod
    def load(cls, path: str) -> "MoveValueModel":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(folders.join(path, "regression")))
