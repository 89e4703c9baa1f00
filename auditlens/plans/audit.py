"""Run any chosen audit rules over one parsed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.operators import access_rules as D
from auditlens.operators import authorization_rules as A
from auditlens.operators import login_rules as L
from auditlens.operators.counting import CountingRule


def counting_rules(settings: S.RuleSettings = S.RuleSettings()) -> dict[str, CountingRule]:
    st, b = settings, settings.split_bucket_ms
    return {
        "login_failure_burst": L.failure_burst_rule(st.burst_window_ms, st.burst_threshold, b),
        "hourly_login_failures": L.hourly_failures_rule(st.hourly_window_ms, st.hourly_threshold, b),
        "daily_login_failures": L.daily_failures_rule(st.tz, st.daily_threshold, b),
        "consecutive_login_failures": L.consecutive_failures_rule(st.streak_window_ms, st.streak_threshold, b),
        "excessive_reads": D.excessive_reads_rule(st.tz, st.read_day_start_hour, st.read_threshold, b),
        "insert_burst": D.insert_burst_rule(st.insert_window_ms, st.insert_threshold, b),
    }


def run_rules(events: DataFrame, staff: DataFrame, watchlist: DataFrame, rules=S.ALL_RULES,
              settings: S.RuleSettings = S.RuleSettings(), flags_only: bool = False) -> dict[str, DataFrame]:
    """Verdicts of each chosen rule, keyed by rule name. ``events`` are accepted events.

    With ``flags_only`` the counting rules return only msg_id, user_id, send_to,
    timestamp and isViolations (no incident tags), which is all summaries need.
    """
    st = settings
    b = st.split_bucket_ms
    if flags_only:
        counting = counting_rules(settings)
        chosen = {r: counting[r].flags(events) for r in rules if r in counting}
        rest = [r for r in rules if r not in counting]
        out = run_rules(events, staff, watchlist, rest, settings) if rest else {}
        return {r: chosen[r] if r in chosen else out[r] for r in rules}
    build = {
        "off_hours_login": lambda: L.off_hours_login(events),
        "departed_staff_login": lambda: L.departed_staff_login(events, staff),
        "login_failure_burst": lambda: L.login_failure_burst(events, st.burst_window_ms, st.burst_threshold, b),
        "hourly_login_failures": lambda: L.hourly_login_failures(events, st.hourly_window_ms, st.hourly_threshold, b),
        "daily_login_failures": lambda: L.daily_login_failures(events, st.tz, st.daily_threshold, b),
        "consecutive_login_failures": lambda: L.consecutive_login_failures(
            events, st.streak_window_ms, st.streak_threshold, b),
        "off_hours_authorization": lambda: A.off_hours_authorization(events),
        "unchanged_permission": lambda: A.unchanged_permission(events),
        "key_object_authorization": lambda: A.key_object_authorization(events, watchlist),
        "system_account_change": lambda: A.system_account_change(events, watchlist),
        "unknown_account": lambda: A.unknown_account(events, staff),
        "large_read": lambda: D.large_read(events, st.large_read_threshold),
        "excessive_reads": lambda: D.excessive_reads(events, st.tz, st.read_day_start_hour, st.read_threshold, b),
        "insert_burst": lambda: D.insert_burst(events, st.insert_window_ms, st.insert_threshold, b),
        "delete_operations": lambda: D.delete_operations(events),
        "ddl_operations": lambda: D.ddl_operations(events),
        "api_audit_trail": lambda: D.api_audit_trail(events),
        "key_object_updates": lambda: D.key_object_updates(events, watchlist, st.tz),
    }
    unknown = [r for r in rules if r not in build]
    if unknown:
        raise ValueError(f"unknown rules: {unknown}")
    return {r: build[r]() for r in rules}


def rule_totals(outputs: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: its output row count and its number of violations.

    For key_object_updates, violations is the sum of its counts.
    """
    parts = []
    for rule, df in outputs.items():
        flag = F.col("count") if rule == "key_object_updates" else F.col("isViolations")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.sum(flag).cast("long").alias("violations"))
                     .select(F.lit(rule).alias("rule"), "rows",
                             F.coalesce(F.col("violations"), F.lit(0)).alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
