"""Landing: initial snapshot of source tables into landed tables with landing metadata."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight import schemas

DEFAULT_SNAPSHOT_AT = datetime(2026, 12, 1, 0, 0, 0)


def matching_tables(names, pattern: str | None) -> list[str]:
    """Table names matching ``pattern`` as a whole (all names when no pattern)."""
    if pattern is None:
        return list(names)
    rx = re.compile(pattern)
    return [n for n in names if rx.fullmatch(n)]


def stamp(source: DataFrame, table: str, at: datetime = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """A source table as a landed table: first and last arrival ``at``, not deleted."""
    ts = F.lit(at).cast("timestamp_ntz")
    return source.select(*[F.col(c).cast(t) for c, t in schemas.SOURCE_COLUMNS[table]],
                         ts.alias("_inserted_at"), ts.alias("_updated_at"),
                         F.lit(False).alias("_deleted"))
