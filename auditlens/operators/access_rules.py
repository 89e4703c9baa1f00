"""Data-access rules. Input: accepted events, copies allowed.
``unique`` says that there are none.

Object fields of data-access events come from ``operation.optional`` when present.
*Sensitive* means ``lower(infotype) == 'sensitivelog'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions.columns import local_time, long_sum
from auditlens.operators.counting import CountingRule
from auditlens.operators import verdicts as V
from auditlens.operators.normalize import one_per_message


def _infotype(value: str):
    return F.lower(F.col("infotype")) == value


def sensitive(events: DataFrame) -> DataFrame:
    return events.where(F.col("is_access_family") & _infotype("sensitivelog"))


def large_read(events: DataFrame, threshold: int = 100_000, actions=("select",), unique: bool = False) -> DataFrame:
    """Flag sensitive reads returning at least ``threshold`` rows (inclusive). Empty users are kept."""
    scope = sensitive(events).where(F.col("opra_type").isin(*actions))
    flag = F.col("affect_num") >= threshold
    return one_per_message(scope.select(*V.access_columns(), *V.verdict(flag)), unique=unique)


def large_export_read(events: DataFrame, threshold: int = 100_000) -> DataFrame:
    """As large_read, treating 'export' as a read."""
    return large_read(events, threshold, actions=("select", "export"))


def delete_operations(events: DataFrame, unique: bool = False) -> DataFrame:
    """All sensitive events; flag the action 'delete' (exactly)."""
    flag = F.col("opra_type") == "delete"
    return one_per_message(sensitive(events).select(*V.access_columns(), *V.verdict(flag)), unique=unique)


def ddl_operations(events: DataFrame, unique: bool = False) -> DataFrame:
    """All sensitive events; flag schema changes, which producers log as action 'other'."""
    flag = F.col("opra_type") == "other"
    return one_per_message(sensitive(events).select(*V.access_columns(), *V.verdict(flag)), unique=unique)


def api_audit_trail(events: DataFrame, unique: bool = False) -> DataFrame:
    """Every API data-access event, never flagged, always tagged."""
    scope = events.where(F.col("is_access_family") & _infotype("apilog"))
    return one_per_message(scope.select(*V.access_columns(), *V.verdict(F.lit(False), F.col("event_tag"))), unique=unique)


def _sensitive_action(action: str):
    def scope(events: DataFrame) -> DataFrame:
        return sensitive(events).where((F.col("opra_type") == action) & F.col("has_user"))
    return scope


def _read_day(tz: str, day_start: int):
    return lambda: F.to_date(local_time(F.col("ts_ms"), tz) - F.expr(f"INTERVAL {int(day_start)} HOURS"))


def excessive_reads_rule(tz: str = "UTC", day_start: int = 18, threshold: int = 200,
                         bucket_ms: int = S.HOUR_MS) -> CountingRule:
    return CountingRule("excessive_reads", _sensitive_action("select"), V.access_columns, lambda: F.lit(True),
                        "influen_num", threshold, "period", period=_read_day(tz, day_start), bucket_ms=bucket_ms)


def insert_burst_rule(window_ms: int = 10 * S.MINUTE_MS, threshold: int = 10_000,
                      bucket_ms: int = S.HOUR_MS) -> CountingRule:
    return CountingRule("insert_burst", _sensitive_action("insert"), V.access_columns, lambda: F.lit(True),
                        "influen_num", threshold, "trailing", window_ms=window_ms, bucket_ms=bucket_ms)


def excessive_reads(events: DataFrame, tz: str = "UTC", day_start: int = 18, threshold: int = 200,
                    bucket_ms: int = S.HOUR_MS) -> DataFrame:
    """Count each user's sensitive reads since ``day_start`` local time; flag counts above ``threshold``."""
    return excessive_reads_rule(tz, day_start, threshold, bucket_ms).verdicts(events)


def insert_burst(events: DataFrame, window_ms: int = 10 * S.MINUTE_MS, threshold: int = 10_000,
                 bucket_ms: int = S.HOUR_MS) -> DataFrame:
    """Count each user's sensitive inserts (events) in the trailing ten minutes; flag above ``threshold``."""
    return insert_burst_rule(window_ms, threshold, bucket_ms).verdicts(events)


def key_object_update_events(events: DataFrame, watchlist: DataFrame, tz: str = "UTC") -> DataFrame:
    """Abnormal updates by key-object accounts: raw user id equal to the number of a type-3 watchlist row."""
    keys = watchlist.where(F.col("user_type") == 3).select(F.col("user_id").cast("string").alias("_key")).distinct()
    scope = events.where(F.col("is_access_family") & (F.col("opra_type") == "update")
                         & F.col("has_user") & (F.col("abnormal") != ""))
    matched = scope.join(keys, F.col("raw_user_id") == F.col("_key"), "left_semi")
    return one_per_message(matched.select(
        "msg_id", F.col("raw_user_id").alias("userId"),
        F.date_format(local_time(F.col("ts_ms"), tz), "yyyyMMddHHmmss").alias("timestamp"),
        F.col("opra_type").alias("Do")))


def count_key_object_updates(per_event: DataFrame) -> DataFrame:
    """Totals per (userId, timestamp, Do) of key-object update events, largest first."""
    return (one_per_message(per_event).groupBy("userId", "timestamp", "Do").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.desc("timestamp")))


def key_object_updates(events: DataFrame, watchlist: DataFrame, tz: str = "UTC") -> DataFrame:
    """Number of abnormal key-object updates per (user, second, action), largest first."""
    return count_key_object_updates(key_object_update_events(events, watchlist, tz))


def read_volume_by_period(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each user's sensitive reads and rows read per local day, week (from Monday) and month."""
    scope = sensitive(events).where((F.col("opra_type") == "select") & F.col("has_user"))
    day = F.to_date(local_time(F.col("ts_ms"), tz))
    # One row per message (a balanced shuffle on msg_id), then a partially aggregated
    # count per (user, period): one busy account is combined map-side before its shuffle.
    per_msg = one_per_message(scope.select("msg_id", "user_id", "affect_num", day.alias("_d")))
    periods = per_msg.select(
        "user_id", "affect_num",
        F.explode(F.array(
            F.struct(F.lit("day").alias("period"), F.col("_d").alias("period_start")),
            F.struct(F.lit("week").alias("period"), F.date_trunc("week", F.col("_d")).cast("date").alias("period_start")),
            F.struct(F.lit("month").alias("period"), F.trunc(F.col("_d"), "month").alias("period_start")),
        )).alias("_p"))
    return (periods.groupBy("user_id", F.col("_p.period").alias("period"), F.col("_p.period_start").alias("period_start"))
            .agg(F.count(F.lit(1)).alias("reads"), long_sum(F.col("affect_num")).alias("rows_read")))
