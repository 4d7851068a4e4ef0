"""Where jobs write their tables: a shared folder named by the cluster.

Jobs that write (applied tables, quarantined events, streaming state, exports) put
their output under the folder the session names in ``spark.checkpoint.dir`` (the
shared storage every executor can reach), in a fresh sub-folder per run, so a run
never overwrites a path another run is reading.  Only a local-mode session without
that setting gets a fresh local folder, which is then recorded as its checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on HDFS or an "
                "object store) before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="claimsight-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/claimsight/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table read back.

    Reading back cuts the lineage, so later steps and retries start from stored data.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet_counted(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to ``path`` and count its rows in the same pass.

    Returns the written table read back and the number of rows written.
    """
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = obs.get["rows"]
    return df.sparkSession.read.schema(df.schema).parquet(path), rows


def write_many(frames: dict[str, DataFrame], max_parallel: int = 8) -> dict[str, tuple]:
    """Write independent DataFrames to their paths concurrently (one Spark job each).

    Returns ``{path: (table read back, rows written)}``.  Jobs submitted from several
    threads run side by side on the cluster, which keeps small writes from queueing
    behind each other.
    """
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(frames))) as pool:
        futures = {path: pool.submit(write_parquet_counted, df, path)
                   for path, df in frames.items()}
        return {path: f.result() for path, f in futures.items()}


def store_in(folder: str):
    """A function that writes named tables under ``folder`` and returns them as read back."""
    def store(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        written = write_many({f"{folder}/{name}": df for name, df in frames.items()})
        return {name: written[f"{folder}/{name}"][0] for name in frames}

    return store
