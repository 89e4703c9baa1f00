"""Batch sources: the raw message feed, the archive and the two lookup lists.

Every reader takes a location and returns a lazily evaluated DataFrame; column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("cell_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread_small_input(df: DataFrame, at_most: int = 128 << 20) -> DataFrame:
    """Spread an input of ``at_most`` bytes over the cores; a larger one is never shuffled.

    A small table is often stored as one row group, which a single task would parse.
    """
    if int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) > at_most:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message topic as landed: msg_id, kafka_partition, arrival_time, msg_key, value."""
    return spread_small_input(read_table(spark, data_dir, "audit_feed"))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive, one row per cell: row_key, qualifier, cell_time, value."""
    return read_table(spark, data_dir, "log_archive")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``, in any store that Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HR staff directory: username, hr_status, dept, updated_at."""
    return read_table(spark, data_dir, "staff_directory")


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched accounts: user_id, username, user_type, added_at."""
    return read_table(spark, data_dir, "watchlist")


def read_dimension_jdbc(spark: SparkSession, url: str, table: str, columns, **options) -> DataFrame:
    """A lookup list from a database table, with only the named columns."""
    return spark.read.jdbc(url, table, properties=options).select(*columns)


def month_before(as_of=None) -> str:
    """'yyyyMM' of the calendar month before ``as_of`` (a date or 'yyyy-MM-dd'; default today)."""
    import datetime as dt

    if as_of is None:
        as_of = dt.date.today()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    first = as_of.replace(day=1)
    prev = first - dt.timedelta(days=1)
    return f"{prev.year:04d}{prev.month:02d}"


# The month scan stated in SQL (DuckDB dialect), with the default month: the calendar
# month before today.
ARCHIVE_MONTH_SQL = """
SELECT row_key, qualifier, cell_time, value
FROM log_archive
WHERE starts_with(row_key, strftime(date_trunc('month', current_date) - INTERVAL 1 DAY, '%Y%m'))
  AND regexp_matches(row_key, '^[0-9]{8}')
"""


def scan_archive(archive: DataFrame, month: str | None = None, as_of=None) -> DataFrame:
    """Every archived cell of one month: row keys that start with the month's 'yyyyMM'.

    The key must begin with a full 'yyyyMMdd' date, so undated and dashed keys never
    match. The prefix test becomes a pushed-down ``StringStartsWith`` filter, so a
    store sorted or partitioned by key reads only that month.
    """
    if month is None:
        month = month_before(as_of)
    if len(month) != 6 or not month.isdigit():
        raise ValueError(f"month must be 'yyyyMM', got {month!r}")
    return archive.where(F.col("row_key").startswith(month)
                         & F.col("row_key").rlike(r"^[0-9]{8}"))
