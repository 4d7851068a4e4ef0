"""Headed CSV files of the operational tables: typed positional load and exact export.

Format: comma separated, one header line, double quotes around fields holding a comma,
quote or line break, quotes doubled inside, ``\\N`` for NULL.  An unquoted empty field
reads as NULL and a quoted empty field as an empty string; spaces are never trimmed.
Timestamps are written and read in UTC.  Fields are read by position under the
table's declared schema (never inferred).

Fields may hold line breaks, so files are read in multi-line mode, which reads each
file in one task; exports write one file per partition, so a large table still loads
with as many tasks as it has files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsight import schemas

CSV_OPTIONS = {
    "header": True, "sep": ",", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC", "encoding": "UTF-8",
}
CORRUPT = "_corrupt_record"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files under ``path`` (replacing it)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_csv_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as headed CSV under ``path`` and return the rows written."""
    obs = Observation(f"csv-{uuid.uuid4().hex}")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return obs.get["rows"]


def read_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files of ``table`` under its source schema, by position.

    Adds ``_corrupt_record`` holding the raw text of rows whose field count is wrong or
    whose values do not parse as their types (NULL for good rows).
    """
    schema = T.StructType(schemas.source_schema(table).fields
                          + [T.StructField(CORRUPT, T.StringType(), True)])
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", multi_line).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).option("enforceSchema", True)
            .csv(path))


def split_rejected(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in source columns, rejected rows with a reason)."""
    key = schemas.PRIMARY_KEY[table]
    reason = (F.when(F.col(CORRUPT).isNotNull(), F.lit("unparseable"))
              .when(F.col(key).isNull(), F.lit("null_key")))
    tagged = raw.withColumn("_reason", reason)
    ok = tagged.filter(F.col("_reason").isNull()).select(*schemas.source_column_names(table))
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("tbl"), F.col("_reason").alias("reason"),
        F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*schemas.source_column_names(table))))
        .alias("raw"))
    return ok, bad
