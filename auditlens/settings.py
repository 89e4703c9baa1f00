"""Default rule settings and output table names."""

from __future__ import annotations

from dataclasses import dataclass, field

# Family membership: lower-cased infotype values, and exact (case-sensitive) actions.
LOGIN_INFOTYPES = ("loadlog",)
LOGIN_ACTIONS = ("login", "logout", "authenticate")
AUTH_INFOTYPES = ("authlog", "hueauthlog")
AUTH_ACTIONS = ("add", "del", "update")
ACCESS_INFOTYPES = ("sensitivelog", "apilog")
# 'delect' is a misspelling some producers use; 'delete' is accepted as well.
ACCESS_ACTIONS = ("insert", "select", "update", "delete", "delect", "other", "export")

# Working hours: 09:00:00 to 17:59:59 local time.
WORK_START_HOUR = 9
WORK_END_HOUR = 18

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds and windows of the audit rules. Verdicts use '>' except large reads ('>=')."""

    tz: str = "UTC"
    burst_window_ms: int = 5 * MINUTE_MS
    burst_threshold: int = 8
    hourly_window_ms: int = 60 * MINUTE_MS
    hourly_threshold: int = 8
    daily_threshold: int = 10
    streak_window_ms: int = 5 * MINUTE_MS
    streak_threshold: int = 5
    attempt_window_ms: int = 10 * MINUTE_MS
    attempt_threshold: int = 8
    large_read_threshold: int = 100_000
    read_day_start_hour: int = 18
    read_threshold: int = 200
    insert_window_ms: int = 10 * MINUTE_MS
    insert_threshold: int = 10_000
    # A message whose event time is more than this after its arrival is rejected.
    max_clock_skew_ms: int = DAY_MS
    # Time-bucket length used to split one account's history across tasks.
    split_bucket_ms: int = HOUR_MS
    tables: dict = field(default_factory=lambda: dict(VERDICT_TABLES))


# Output table of each rule.
VERDICT_TABLES = {
    "off_hours_login": "biz_log_notworklogin",
    "departed_staff_login": "biz_log_quitlogin",
    "login_failure_burst": "biz_log_minlogfail",
    "hourly_login_failures": "biz_log_hourloginfail",
    "daily_login_failures": "biz_log_dayloginfail",
    "consecutive_login_failures": "biz_log_freqfail",
    "off_hours_authorization": "biz_log_notworkoper",
    "unchanged_permission": "biz_log_issamper",
    "key_object_authorization": "biz_log_iskeyobject",
    "system_account_change": "biz_log_isdschange",
    "unknown_account": "biz_log_unknownaccount",
    "large_read": "biz_log_affectabnormal",
    "excessive_reads": "biz_log_countselectabnormal",
    "insert_burst": "biz_log_shorttimeabnomal",
    "delete_operations": "biz_log_isdelete",
    "ddl_operations": "biz_log_isddl",
    "api_audit_trail": "biz_log_apilog",
    "key_object_updates": "biz_log_keyUpdate",
}

LOGIN_RULES = ("off_hours_login", "departed_staff_login", "login_failure_burst",
               "hourly_login_failures", "daily_login_failures", "consecutive_login_failures")
AUTH_RULES = ("off_hours_authorization", "unchanged_permission", "key_object_authorization",
              "system_account_change", "unknown_account")
ACCESS_RULES = ("large_read", "excessive_reads", "insert_burst", "delete_operations",
                "ddl_operations", "api_audit_trail", "key_object_updates")
ALL_RULES = LOGIN_RULES + AUTH_RULES + ACCESS_RULES
PER_EVENT_RULES = tuple(r for r in ALL_RULES if r != "key_object_updates")
