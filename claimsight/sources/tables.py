"""Scans of landed tables by name (one Parquet dataset per table under a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsight import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a landed operational table under its declared schema."""
    return spark.read.schema(schemas.landed_schema(name)).parquet(table_path(data_dir, name))


def read_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the row-level change feed under its declared schema."""
    return spark.read.schema(schemas.CHANGE_EVENTS_SCHEMA).parquet(
        table_path(data_dir, "change_events"))


class Tables:
    """Lazily scanned landed tables of one data folder, looked up by attribute or key.

    Nothing is read until a plan that uses a table runs; Catalyst then prunes columns
    and pushes filters into each Parquet scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name == "change_events":
                self._cache[name] = read_change_events(self.spark, self.data_dir)
            else:
                self._cache[name] = read_landed(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir"):
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of this set with some tables swapped for other DataFrames."""
        merged = dict(self._cache)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
