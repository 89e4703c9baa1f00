"""Counting rules on a stream: recount only the days that new messages touch.

A late message changes the counts and incident tags after it, so the verdicts of a rule lie in one folder per day
of the event, and a batch replaces the folders from its oldest message on. Counts need the rows of one more day.
Tags depend on an account's whole past: for each day, the place where the tags of that day's accounts stood at its end is
kept, and every few days that of all accounts, so that few days need reading. What a batch costs therefore follows from how late its messages are, not from the history.

Each account's rows are counted by the same operators as in batch, which split busy accounts by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions.columns import local_time, utc_day
from auditlens.operators import access_rules as D
from auditlens.operators.counting import CountingRule
from auditlens.sources.sinks import append_run, replace_parts, run_folder
from auditlens.sources.tables import exists

# Rows before the first recounted day that its counts may need: a local day of 25 hours, or a trailing window.
CONTEXT_MS = 26 * S.HOUR_MS
FULL_EVERY = 16  # days between two that keep where all accounts' tags stood


def _day(ts_ms: str) -> Column:
    return F.floor(F.col(ts_ms) / S.DAY_MS).cast("int")


def _standing_before(spark: SparkSession, path: str, day: int, columns) -> DataFrame | None:
    """Where each account's tag stood before ``day``."""
    if not exists(spark, path):
        return None
    kept = spark.read.parquet(path).where(F.col("day") < day)
    full = kept.where("full").agg(F.max("day")).first()[0]
    if full is None:
        return None
    latest = kept.where(F.col("day") >= full).groupBy("user_id").agg(F.max_by(F.struct(*columns), "day").alias("last"))
    return latest.select("last.*")


def _standing(tagged: DataFrame, rule: CountingRule, first_day: int) -> DataFrame | None:
    """An account's last row up to the end of a day, with the tag it left, for the days on which it has events.

    The first day and then one in every ``FULL_EVERY`` have such a row for all accounts (``full``).
    For the next tag it matters whether the last row's minute had a hit, and that hit's count.
    """
    days = sorted(row[0] for row in tagged.select(_day("ts_ms")).distinct().collect() if row[0] >= first_day)
    if not days:
        return None
    full = [day for before, day in zip([None, *days], days) if before is None or day // FULL_EVERY > before // FULL_EVERY]
    last = F.max(F.struct("ts_ms", "msg_id", "event_tag", *rule.parts, F.col("_tag").alias("_before")))
    last_hit = F.max(F.when(F.col("_hit") == 1, F.struct("ts_ms", "msg_id", "_count")))
    ends = tagged.groupBy("user_id", _day("ts_ms").alias("active")).agg(last.alias("last"), last_hit.alias("hit"))
    minute = lambda ts_ms: F.floor(F.col(ts_ms) / S.MINUTE_MS)
    rows = ends.select("user_id", "active", "last.*", F.coalesce(F.col("hit._count"), F.lit(0)).cast("long").alias("_count"),
                       F.coalesce(minute("hit.ts_ms") == minute("last.ts_ms"), F.lit(False)).cast("int").alias("_hit"))
    until = rows.withColumn("next", F.lead("active").over(Window.partitionBy("user_id").orderBy("active")))
    holds = lambda day: (day >= F.col("active")) & F.coalesce(day < F.col("next"), F.lit(True))
    own = F.when(F.col("active") >= first_day, F.array("active")).otherwise(F.array().cast("array<int>"))
    kept = until.withColumn("day", F.explode(F.array_union(own, F.filter(F.array(*map(F.lit, full)), holds))))
    return kept.withColumn("full", F.col("day").isin(full)).drop("active", "next")


def recount(rule: CountingRule, events: DataFrame, first_day: int, table: str, state: str) -> None:
    """Replace the verdicts of ``rule`` from ``first_day`` (days since 1970) on.

    ``events``: all accepted events from ``CONTEXT_MS`` before that day, one row for each message.
    """
    spark = events.sparkSession
    rows = rule.project(events)
    fresh = F.col("ts_ms") >= first_day * S.DAY_MS
    counted = rule.counts(rule.narrow(rows)).where(fresh).withColumn("_before", F.lit(None).cast("string"))
    earlier = _standing_before(spark, state, first_day, counted.columns)
    if earlier is not None:
        counted = counted.unionByName(earlier)
    tagged = append_run(rule.tags(counted, initial="_before", raw_out="_tag"), run_folder(spark, rule.name))
    verdicts = rule.assemble(rows.where(fresh), tagged.where(fresh & (F.col("_hit") == 1)).select("msg_id", "_count", "_incident"))
    replace_parts(verdicts.withColumn("day", utc_day(F.col("timestamp").cast("long"))), table, "day")
    standing = _standing(tagged, rule, first_day)
    if standing is not None:
        replace_parts(standing, state, "day")


def recount_key_object_updates(events: DataFrame, watchlist: DataFrame, first_day: int, table: str, tz: str) -> None:
    """Replace the totals of key-object updates from the local day on in which ``first_day`` begins."""
    totals = D.count_key_object_updates(D.key_object_update_events(events, watchlist, tz))
    days = totals.withColumn("day", F.to_date(F.substring("timestamp", 1, 8), "yyyyMMdd"))
    replace_parts(days.where(F.col("day") >= F.to_date(local_time(F.lit(first_day * S.DAY_MS), tz))), table, "day")
