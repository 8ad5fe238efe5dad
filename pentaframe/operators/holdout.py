"""Evaluate a fitted model on each data split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pentaframe.operators.metrics import build_binary_report
from pentaframe.operators.sampling import TEST, in_split


def build_binary_split_report(scored: DataFrame, auc_by_split: DataFrame) -> DataFrame:
    """Report example and positive counts, accuracy, log loss, F1 and ``auc`` (where provided) per ``split``."""
    return build_binary_report(scored, ["split"]).join(
        auc_by_split.select("split", "auc"), "split", "left"
    )


def with_test_metrics(
    df: DataFrame, report: DataFrame, *metric_names: str
) -> DataFrame:
    """Add the report's test metrics as constant ``test_<metric>`` columns; null if there is no test split."""
    test_row = report.filter(in_split(TEST)).first()
    metrics = {name: test_row[name] if test_row else None for name in metric_names}
    return df.withColumns(
        {f"test_{name}": F.lit(value).cast("double") for name, value in metrics.items()}
    )
