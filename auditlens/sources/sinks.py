"""Sinks: verdict and extract tables, and the shared work folder.

Tables are Parquet folders under a root location. Appends from a stream are made
idempotent by writing each micro-batch into its own ``batch_id=<n>`` folder with
overwrite, so a retried batch replaces its earlier attempt instead of adding rows.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Audit tables repeat the text of messages, which zstd stores in much less room than Spark's default.
PACKED = {"compression": "zstd"}


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (tests, a laptop), a
    fresh local folder is created and set; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="auditlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared work folder."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or overwrite) a bounded result to a Parquet table."""
    df.write.mode(mode).parquet(path)


def write_tables(tables: dict, mode: str = "append", concurrency: int = 4) -> None:
    """Write several results (path -> DataFrame) as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for f in [pool.submit(write_table, df, path, mode) for path, df in tables.items()]:
            f.result()


def write_batch(df: DataFrame, path: str, part: str) -> None:
    """Write one micro-batch's rows into folder ``part``; a retry of the batch replaces them."""
    df.write.mode("overwrite").parquet(os.path.join(path, part))


def replace_parts(df: DataFrame, path: str, column: str) -> None:
    """Write rows in place of those that a table, with one folder for each value of ``column``, holds for the same values.

    Folders of other values keep their files.
    """
    df.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **PACKED).partitionBy(column).parquet(path)


def append_run(df: DataFrame, table: str, run_id: str | None = None) -> DataFrame:
    """Append a job's rows to a table as the part of one run, and return them from there.

    Repeating a run under the same ``run_id`` replaces its part, so a retry adds nothing.
    """
    part = os.path.join(table, f"run={run_id or uuid.uuid4().hex[:12]}")
    df.write.mode("overwrite").options(**PACKED).parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part)


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, **options) -> None:
    """Append a result to a database table with batched inserts."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=options)

