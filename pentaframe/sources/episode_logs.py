"""Read observations from exported game logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_SCHEMA = """
    episode_id bigint,
    observations array<struct<
        step int, reward int, total_score bigint, end_game boolean, player array<int>,
        monsters array<array<int>>, diamonds array<array<int>>, walls array<array<int>>,
        possible_actions array<int>>>
"""


def read_episode_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON log as one row per observation. Each line may contain a full or partial episode."""
    return spark.read.json(path, _LINE_SCHEMA, mode="FAILFAST").select(
        "episode_id", F.inline("observations")
    )
