"""Landing micro-batches: append each message once, whenever its copies arrive.

Copies of a message share its msg_id and its arrival time. Tables are partitioned by batch and by
day of arrival, so a batch is compared only with what has landed for its own days, however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.operators.normalize import one_per_message
from auditlens.sources.sinks import PACKED
from auditlens.sources.tables import exists

ARRIVAL_DAY = f"CAST(floor(unix_millis(arrival_time) / {S.DAY_MS}) AS INT)"


SHARE_ROWS = 1_000_000  # at most about so many messages of a day are landed by one task


def _first_messages(dated: DataFrame) -> DataFrame:
    """One row for each message of a first batch, with few tasks for each day.

    A first batch may hold months. If every task had messages of every day, the table by day, and those made
    from it, would consist of very many small files.
    """
    sizes = [row[0] for row in dated.groupBy("arrival_day").agg(F.count(F.lit(1))).select("count(1)").collect()]
    share = min(SHARE_ROWS, sum(sizes) // (2 * dated.sparkSession.sparkContext.defaultParallelism) + 1)
    shares = -(-max(sizes, default=1) // share)
    spread = dated.withColumn("_share", F.pmod(F.hash("msg_id"), F.lit(shares))).repartition("arrival_day", "_share")
    return one_per_message(spread, ["arrival_day", "_share", "msg_id"]).drop("_share")


def new_messages(batch: DataFrame, batch_id: int, landed: str) -> DataFrame:
    """One row for each message of the batch that earlier batches haven't landed, with its ``arrival_day``."""
    spark = batch.sparkSession
    dated = batch.withColumn("arrival_day", F.expr(ARRIVAL_DAY))
    if not exists(spark, landed):
        return _first_messages(dated)
    rows = one_per_message(dated)
    days = [row[0] for row in batch.select(F.expr(ARRIVAL_DAY)).distinct().collect()]
    known = spark.read.schema("msg_id long, batch int, arrival_day int").parquet(landed)
    earlier = known.where((F.col("batch") < batch_id) & F.col("arrival_day").isin(days))
    return rows.join(earlier.select("msg_id"), "msg_id", "left_anti")


def land(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's rows to its own part of the table; a retried batch replaces its earlier attempt."""
    rows.write.mode("overwrite").options(**PACKED).partitionBy("arrival_day").parquet(f"{path}/batch={batch_id}")
