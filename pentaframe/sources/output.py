"""The output folder for a job's tables and models."""

from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from pentaframe.sources import folders
from pentaframe.sources.csv_files import write_csv
from pentaframe.workspace import new_scratch_path

# Subfolder with an empty marker file for each output that a job has written.
_WRITE_MARKERS = "_written"


class OutputFolder:
    """Named outputs under one folder. A rerun overwrites only outputs previously written by a job."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self.root = path or new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return folders.join(self.root, name)

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested folder for a multi-part output."""
        return OutputFolder(self._spark, self.path(name))

    def claim(self, name: str) -> str:
        """Mark an output path as safe to overwrite and return it. Fails if the path exists without a marker."""
        path = self.path(name)
        marker = folders.join(self.root, _WRITE_MARKERS, name)
        if not folders.exists(self._spark, marker):
            if folders.exists(self._spark, path):
                raise FileExistsError(
                    f"{path} was not written by a job and will not be replaced"
                )
            folders.write_bytes(self._spark, marker, b"")
        return path

    def write_table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so downstream steps do not recompute it."""
        df.write.parquet(
            self.claim(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        return (
            self._spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def write_csv(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as CSV files with a header."""
        write_csv(df, self.claim(name), mode="overwrite")

    def write_json(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as JSON Lines, including null fields."""
        df.write.json(self.claim(name), mode="overwrite", ignoreNullFields=False)

    def write_lines(self, df: DataFrame, name: str) -> None:
        """Write the single string column of ``df`` as text, one line per row."""
        df.write.mode("overwrite").text(self.claim(name))

    def write_model(self, model: MLWritable, name: str) -> None:
        """Save an MLlib model or pipeline."""
        model.write().overwrite().save(self.claim(name))
