"""Intermediate tables of one run, stored on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.sources import storage

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Stores DataFrames under a fresh folder, so that later steps start from written data.

    A lost executor then costs at most the step it was working on. Shuffle files are
    released as soon as a step's table is written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = storage.new_run_dir(spark, job)
        self._stored: dict[str, DataFrame] = {}
        self._count = 0

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{self._count}-{name}"
        self._count += 1
        before = self.spark.conf.get(RELEASE_SHUFFLES)
        self.spark.conf.set(RELEASE_SHUFFLES, "true")
        try:
            rows.write.parquet(path)
        finally:
            self.spark.conf.set(RELEASE_SHUFFLES, before)
        stored = self.spark.read.schema(rows.schema).parquet(path)
        self._stored[path] = stored
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that this workspace stored and nothing reads any more."""
        path = next(path for path, table in self._stored.items() if table is stored)
        del self._stored[path]
        self._delete(path)

    def store_last(self, rows: DataFrame, name: str) -> DataFrame:
        """Store a result, and delete all other tables of this workspace."""
        others = list(self._stored.values())
        result = self.store(rows, name)
        for table in others:
            self.drop(table)
        return result

    def _delete(self, path: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def file_batches(table: DataFrame, most: int = 4) -> list[DataFrame]:
    """A stored Parquet table as up to `most` batches of whole files, in file order.

    `table` must be a plain scan: only then do its files hold exactly its rows.
    """
    files = sorted(table.inputFiles())
    each = max(1, -(-len(files) // most))
    read = table.sparkSession.read.schema(table.schema)
    return [read.parquet(*files[k : k + each]) for k in range(0, len(files), each)] or [table]


def key_batches(table: DataFrame, key: str, count: int = 4) -> list[DataFrame]:
    """`table` as `count` batches by a hash of `key`, so that all rows of one key come in one batch."""
    return [table.filter(F.pmod(F.xxhash64(key), F.lit(count)) == k) for k in range(count)]
