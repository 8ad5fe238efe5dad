"""Versioned Parquet tables with support for upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pentaframe.sources import folders

# Forces a _SUCCESS marker on commit, even on clusters that disable it by default.
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class VersionedTable:
    """A table partitioned as ``version=0``, ``version=1``, ..., where only committed partitions are read.

    Writes are idempotent: rewriting a version overwrites it, so a retry after a failure adds no duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(schema)
        self.columns = self._schema.names

    def _part(self, version: int) -> str:
        return folders.join(self._path, f"version={version}")

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        names = folders.list_folder(self._spark, self._path)
        versions = [
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        ]
        for version in sorted(versions, reverse=True):
            if folders.exists(
                self._spark, folders.join(self._part(version), "_SUCCESS")
            ):
                return version + 1
        return 0

    def write(self, df: DataFrame, version: int) -> None:
        """Write or overwrite the partition for ``version``."""
        writer = df.select(*self.columns).write.option(_SUCCESS_MARKER_SETTING, True)
        writer.parquet(self._part(version), mode="overwrite")

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all committed ones by default), including the ``version`` column."""
        schema = StructType([*self._schema]).add("version", "long")
        versions = range(self.next_version()) if versions is None else versions
        if not versions:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(*map(self._part, versions))


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows, and reads return the latest row per key.

    Compaction is tiered: every ``merge_every``-th version compacts the partitions since the previous
    compaction, and higher tiers do the same at each power of ``merge_every``. Read and write amplification
    thus grow logarithmically with the number of versions. Superseded partitions are no longer read and
    may be expired. A row matching ``is_deleted`` is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_every: int = 16,
        is_deleted: Column | None = None,
    ):
        self._parts = VersionedTable(spark, path, schema)
        self._keys = list(keys)
        self._merge_every = merge_every
        self._is_present = F.lit(True) if is_deleted is None else ~is_deleted

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return self._parts.next_version()

    def _first_in(self, version: int) -> int:
        """Return the earliest version covered by the partition for ``version``."""
        span = 1
        while version > 0 and version % (span * self._merge_every) == 0:
            span *= self._merge_every
        return 0 if version == span > 1 else version - span + 1

    def _updates(self, start: int, end: int) -> DataFrame:
        versions = []
        while end > start:
            versions.append(end - 1)
            end = self._first_in(end - 1)
        return self._parts.read(versions)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "version").alias(name)
            for name in df.columns
            if name not in self._keys
        )
        return df.groupBy(*self._keys).agg(*latest_values).select(*self._parts.columns)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``matching`` restricts the result to its keys, and may contain all key columns or a subset.
        """
        df = self._updates(0, self.next_version() if before is None else before)
        if matching is not None:
            lookup_keys = matching.select(F.struct("*").alias("_wanted"))
            df = df.join(
                lookup_keys,
                F.struct(*matching.columns) == F.col("_wanted"),
                "left_semi",
            )
        return self._newest(df).filter(self._is_present)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace the rows of ``df``. Versions must be consecutive from 0; the latest may be retried."""
        first_version = self._first_in(version)
        if first_version < version:
            changes = df.select(*self._parts.columns, F.lit(version).alias("version"))
            df = self._newest(
                self._updates(first_version, version).unionByName(changes)
            )
        self._parts.write(
            df if first_version > 0 else df.filter(self._is_present), version
        )
