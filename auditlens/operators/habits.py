"""Unusual activity: how surprising an account's new events are beside its own past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HABITS = ("hour", "host", "action", "table")


def activities(history: DataFrame) -> DataFrame:
    """Events of an account that agree in day, hour, host, action and table, as one row with their number.

    The busiest accounts repeat themselves most, so this is where they shrink.
    """
    named = history.where("has_user AND (is_login OR is_auth OR is_access)").select(
        "user_id", F.to_date("event_time").alias("day"), F.col("local_hour").cast("string").alias("hour"), F.lower("hostname").alias("host"),
        F.col("opra_type").alias("action"), F.lower(F.concat_ws(".", F.expr("nullif(event_database_name, '')"), F.expr("nullif(event_table_name, '')"))).alias("table"), "event_time")
    return named.groupBy("user_id", "day", *HABITS).agg(F.count("*").alias("events"), F.min("event_time").alias("first_time"))


def unusual_activities(past: DataFrame, new: DataFrame, most: int = 20, prior: float = 10.0, slices: int = 64) -> DataFrame:
    """The ``most`` unusual new activities of each day: (day, rank, user_id, HABITS, events, first_time, score, oddest).

    An account's chance of a value is its share in the account's past, smoothed by ``prior`` events spread as those of all
    accounts; an account without a past is so compared with everyone. The score sums, over hour, host, action and table,
    the bits by which the value surprises more than the account's past events did on average. oddest names the habit
    that adds most.
    """
    def by_habit(rows: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(habit).alias("habit"), F.col(habit).alias("value")) for habit in HABITS]
        return rows.select("*", F.inline(F.array(*pairs)))

    own = by_habit(past).groupBy("habit", "value", "user_id").agg(F.sum("events").alias("own"))
    everyone = own.groupBy("habit", "value").agg(F.sum("own").alias("of_all"))
    accounts = past.groupBy("user_id").agg(F.sum("events").alias("total"))
    overall = past.agg(F.sum("events")).first()[0] or 0
    share = (F.coalesce("of_all", F.lit(0)) + 1) / F.lit(overall + 1)
    bits = -F.log2((F.coalesce("own", F.lit(0)) + prior * share) / (F.coalesce("total", F.lit(0)) + prior))

    def surprising(rows: DataFrame) -> DataFrame:
        return rows.join(everyone, ["habit", "value"], "left").join(accounts, "user_id", "left").withColumn("bits", bits)

    usual = surprising(own).groupBy("user_id", "habit").agg((F.sum(F.col("bits") * F.col("own")) / F.sum("own")).alias("usual"))
    distinct = by_habit(new).join(own, ["habit", "value", "user_id"], "left")
    scored = surprising(distinct).join(usual, ["user_id", "habit"], "left").withColumn("more", F.col("bits") - F.coalesce("usual", F.lit(0.0)))
    keys = ["day", "user_id", *HABITS, "events", "first_time"]
    result = scored.groupBy(*keys).agg(F.round(F.sum("more"), 6).alias("score"), F.max_by("habit", F.struct("more", "habit")).alias("oddest"))

    # The most unusual of a day are among those of its slices, so no task orders a whole day.
    order = [F.desc("score"), "user_id", *HABITS]
    within = Window.partitionBy("day", F.pmod(F.xxhash64("user_id", *HABITS), F.lit(slices))).orderBy(*order)
    best = result.withColumn("place", F.row_number().over(within)).where(F.col("place") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order))).where(F.col("rank") <= most)
    return ranked.select("day", "rank", *keys[1:], "score", "oddest")


def new_since(history: DataFrame, days: int) -> dt.date | None:
    """The first of the last ``days`` days with events; None for an empty history."""
    last = history.agg(F.max(F.to_date("event_time"))).first()[0]
    return None if last is None else last - dt.timedelta(days=days - 1)
