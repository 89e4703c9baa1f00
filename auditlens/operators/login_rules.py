"""Login rules. Input: accepted events (``normalize.typed_events``), copies allowed.
``unique`` says that there are none.

Scope of every rule: login-family events whose raw user id is not ''.
A failure is ``result == 'fail'`` (case-sensitive); the action is not checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions.columns import local_time
from auditlens.operators.counting import CountingRule
from auditlens.operators import verdicts as V
from auditlens.operators.normalize import one_per_message


def login_scope(events: DataFrame) -> DataFrame:
    return events.where(F.col("is_login_family") & F.col("has_user"))


def off_hours(local_hour):
    return (local_hour < S.WORK_START_HOUR) | (local_hour >= S.WORK_END_HOUR)


def off_hours_login(events: DataFrame, unique: bool = False) -> DataFrame:
    """Flag logins outside 09:00-17:59 local time. The tag is timestamp + interface_no, no separator."""
    flag = off_hours(F.col("local_hour"))
    tag = F.when(flag, F.concat(F.col("timestamp"), F.col("interface_no"))).otherwise(F.lit(""))
    return one_per_message(login_scope(events).select(*V.login_columns(), *V.verdict(flag, tag)), unique=unique)


def departed_staff_login(events: DataFrame, staff: DataFrame, unique: bool = False) -> DataFrame:
    """Flag logins by users whose directory status is not exactly 'A'. Unknown users give no row;
    a user listed with several statuses gives one row per status."""
    statuses = staff.select(F.col("username"), F.col("hr_status")).distinct()
    # Copies go before the join: nothing after it needs a user's rows together, so a busy account can be split.
    logins = one_per_message(login_scope(events).select(*V.login_columns(), "event_tag", "send_to"), unique=unique)
    flag = ~F.coalesce(F.col("hr_status") == "A", F.lit(False))
    joined = logins.join(statuses, F.col("user_id") == F.col("username"), "inner")
    return joined.select(*[c for c in logins.columns if c not in ("event_tag", "send_to")], *V.verdict(flag))


def _fail():
    return F.col("result") == "fail"


def _login_day(tz: str):
    return lambda: F.to_date(local_time(F.col("ts_ms"), tz))


def failure_burst_rule(window_ms: int = 5 * S.MINUTE_MS, threshold: int = 8,
                       bucket_ms: int = S.HOUR_MS) -> CountingRule:
    return CountingRule("login_failure_burst", login_scope, V.login_columns, _fail, "login_count", threshold,
                        "trailing", window_ms=window_ms, bucket_ms=bucket_ms)


def hourly_failures_rule(window_ms: int = 60 * S.MINUTE_MS, threshold: int = 8,
                         bucket_ms: int = S.HOUR_MS) -> CountingRule:
    return CountingRule("hourly_login_failures", login_scope, V.login_columns, _fail, "login_fail_count",
                        threshold, "trailing", window_ms=window_ms, bucket_ms=bucket_ms)


def daily_failures_rule(tz: str = "UTC", threshold: int = 10, bucket_ms: int = S.HOUR_MS) -> CountingRule:
    return CountingRule("daily_login_failures", login_scope, V.login_columns, _fail, "login_fail_count",
                        threshold, "period", period=_login_day(tz), bucket_ms=bucket_ms)


def consecutive_failures_rule(window_ms: int = 5 * S.MINUTE_MS, threshold: int = 5,
                              bucket_ms: int = S.HOUR_MS) -> CountingRule:
    return CountingRule("consecutive_login_failures", login_scope, V.login_columns, _fail, "login_fail_count",
                        threshold, "streak", window_ms=window_ms, policy="streak", bucket_ms=bucket_ms)


def attempt_rate_rule(window_ms: int = 10 * S.MINUTE_MS, threshold: int = 8,
                      bucket_ms: int = S.HOUR_MS) -> CountingRule:
    return CountingRule("login_attempt_rate", login_scope, V.login_columns, lambda: F.lit(True), "login_count",
                        threshold, "trailing", window_ms=window_ms, policy=None, bucket_ms=bucket_ms)


def login_failure_burst(events: DataFrame, window_ms: int = 5 * S.MINUTE_MS, threshold: int = 8,
                        bucket_ms: int = S.HOUR_MS) -> DataFrame:
    """Failures in the trailing five minutes; flagged above eight."""
    return failure_burst_rule(window_ms, threshold, bucket_ms).verdicts(events)


def hourly_login_failures(events: DataFrame, window_ms: int = 60 * S.MINUTE_MS, threshold: int = 8,
                          bucket_ms: int = S.HOUR_MS) -> DataFrame:
    """Failures in the trailing hour; flagged above eight."""
    return hourly_failures_rule(window_ms, threshold, bucket_ms).verdicts(events)


def daily_login_failures(events: DataFrame, tz: str = "UTC", threshold: int = 10,
                         bucket_ms: int = S.HOUR_MS) -> DataFrame:
    """Failures since local midnight; flagged above ten."""
    return daily_failures_rule(tz, threshold, bucket_ms).verdicts(events)


def consecutive_login_failures(events: DataFrame, window_ms: int = 5 * S.MINUTE_MS, threshold: int = 5,
                               bucket_ms: int = S.HOUR_MS) -> DataFrame:
    """Unbroken run of failures within five minutes; flagged above five."""
    return consecutive_failures_rule(window_ms, threshold, bucket_ms).verdicts(events)


def login_attempt_rate(events: DataFrame, window_ms: int = 10 * S.MINUTE_MS, threshold: int = 8,
                       bucket_ms: int = S.HOUR_MS) -> DataFrame:
    """Every login attempt (any action or result) in the trailing ten minutes; flagged above eight."""
    return attempt_rate_rule(window_ms, threshold, bucket_ms).verdicts(events)
