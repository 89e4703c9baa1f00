"""Batch jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder that holds ``audit_feed``,
``log_archive``, ``staff_directory`` and ``watchlist``, and returns the result as a
lazily evaluated DataFrame.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions.aliases import FIELD_ALIASES
from auditlens.operators import access_rules as D
from auditlens.operators import addresses as G
from auditlens.operators import extracts as X
from auditlens.operators import grants as C
from auditlens.operators import habits as B
from auditlens.operators import history as H
from auditlens.operators import investigations as V
from auditlens.operators import keys as E
from auditlens.operators import latency as Y
from auditlens.operators import reports as R
from auditlens.operators import tuning as U
from auditlens.operators import authorization_rules as A
from auditlens.operators import login_rules as L
from auditlens.operators import normalize as N
from auditlens.plans import audit
from auditlens.sources import sinks as K
from auditlens.sources import tables as T


def appends_to(table: str, order=()):
    """A job whose rows are appended to ``table``, in the folder ``output_dir``, and returned from there.

    Without ``output_dir`` the table lies in a folder of its own under the work folder. A retry with the same
    ``run_id`` replaces the rows of the first attempt. ``order``: columns by which the rows come back, largest first.
    """
    def wrap(job):
        @wraps(job)
        def run(spark: SparkSession, data_dir: str, *args, output_dir: str | None = None, run_id: str | None = None,
                **options) -> DataFrame:
            rows = job(spark, data_dir, *args, **options)
            written = K.append_run(rows, os.path.join(output_dir or K.run_folder(spark, job.__name__), table), run_id)
            return written.orderBy(*map(F.desc, order)) if order else written
        return run
    return wrap


def feed_events(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Accepted, typed events of the feed (one row per delivered copy)."""
    return N.typed_events(N.parse_messages(T.read_feed(spark, data_dir)), tz)


# ----------------------------------------------------------------- normalisation


def harmonize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.harmonize_logs(T.read_feed(spark, data_dir))


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.login_events(T.read_feed(spark, data_dir))


def auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.auth_events(T.read_feed(spark, data_dir))


def access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.access_events(T.read_feed(spark, data_dir))


def resolve_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.resolve_actors(T.read_feed(spark, data_dir))


def normalize_event_time(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return N.normalize_event_time(T.read_feed(spark, data_dir), tz)


@appends_to("quarantine")
def reject_invalid_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.reject_invalid_logs(T.read_feed(spark, data_dir))


def normalize_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, families, actor and time of every distinct message, read as a batch."""
    return N.normalize_feed(T.read_feed(spark, data_dir))


# ----------------------------------------------------------------- login rules


@appends_to(S.VERDICT_TABLES["off_hours_login"])
def off_hours_login(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return L.off_hours_login(feed_events(spark, data_dir, tz))


@appends_to(S.VERDICT_TABLES["departed_staff_login"])
def departed_staff_login(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.departed_staff_login(feed_events(spark, data_dir), T.read_staff(spark, data_dir))


@appends_to(S.VERDICT_TABLES["login_failure_burst"])
def login_failure_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.login_failure_burst(feed_events(spark, data_dir))


@appends_to(S.VERDICT_TABLES["hourly_login_failures"])
def hourly_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.hourly_login_failures(feed_events(spark, data_dir))


@appends_to(S.VERDICT_TABLES["daily_login_failures"])
def daily_login_failures(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return L.daily_login_failures(feed_events(spark, data_dir, tz), tz=tz)


@appends_to(S.VERDICT_TABLES["consecutive_login_failures"])
def consecutive_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.consecutive_login_failures(feed_events(spark, data_dir))


def login_attempt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.login_attempt_rate(feed_events(spark, data_dir))


# ----------------------------------------------------------------- authorization rules


@appends_to(S.VERDICT_TABLES["off_hours_authorization"])
def off_hours_authorization(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return A.off_hours_authorization(feed_events(spark, data_dir, tz))


@appends_to(S.VERDICT_TABLES["unchanged_permission"])
def unchanged_permission(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unchanged_permission(feed_events(spark, data_dir))


@appends_to(S.VERDICT_TABLES["key_object_authorization"])
def key_object_authorization(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.key_object_authorization(feed_events(spark, data_dir), T.read_watchlist(spark, data_dir))


@appends_to(S.VERDICT_TABLES["system_account_change"])
def system_account_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.system_account_change(feed_events(spark, data_dir), T.read_watchlist(spark, data_dir))


@appends_to(S.VERDICT_TABLES["unknown_account"])
def unknown_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unknown_account(feed_events(spark, data_dir), T.read_staff(spark, data_dir))


# ----------------------------------------------------------------- data-access rules


@appends_to(S.VERDICT_TABLES["large_read"])
def large_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.large_read(feed_events(spark, data_dir))


def large_export_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.large_export_read(feed_events(spark, data_dir))


@appends_to(S.VERDICT_TABLES["excessive_reads"])
def excessive_reads(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return D.excessive_reads(feed_events(spark, data_dir, tz), tz=tz)


@appends_to(S.VERDICT_TABLES["insert_burst"])
def insert_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.insert_burst(feed_events(spark, data_dir))


@appends_to(S.VERDICT_TABLES["delete_operations"])
def delete_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delete_operations(feed_events(spark, data_dir))


@appends_to(S.VERDICT_TABLES["ddl_operations"])
def ddl_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ddl_operations(feed_events(spark, data_dir))


@appends_to(S.VERDICT_TABLES["api_audit_trail"])
def api_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.api_audit_trail(feed_events(spark, data_dir))


@appends_to(S.VERDICT_TABLES["key_object_updates"], order=("count", "timestamp"))
def key_object_updates(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return D.key_object_updates(feed_events(spark, data_dir, tz), T.read_watchlist(spark, data_dir), tz)


def read_volume_by_period(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return D.read_volume_by_period(feed_events(spark, data_dir, tz), tz)


# ----------------------------------------------------------------- verdict reports


def _summary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events written once to the shared work folder, for jobs that run every rule.

    Each message is parsed once for all rules; the written table also cuts the
    lineage. The message text is left out: summaries never read it.
    """
    events = feed_events(spark, data_dir).withColumn("origin_content", F.lit("")).withColumn(
        "original_cmd", F.lit(""))
    path = K.run_folder(spark, "summary-events")
    events.write.parquet(path)
    return spark.read.parquet(path)


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _summary_events(spark, data_dir)
    outputs = audit.run_rules(events, T.read_staff(spark, data_dir), T.read_watchlist(spark, data_dir),
                              rules=S.PER_EVENT_RULES, flags_only=True)
    return R.verdict_rows(outputs)


def violation_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.violation_daily_summary(_verdicts(spark, data_dir))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_risk_profile(_verdicts(spark, data_dir))


def top_flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_flagged_users(_verdicts(spark, data_dir))


def recipient_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recipient_alert_digest(_verdicts(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.failure_incidents(L.hourly_login_failures(feed_events(spark, data_dir)))


# ----------------------------------------------------------------- account and feed reports


def departed_staff_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.departed_staff_activity(feed_events(spark, data_dir), T.read_staff(spark, data_dir))


def watchlist_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watchlist_activity(feed_events(spark, data_dir), T.read_watchlist(spark, data_dir))


def dynamic_read_threshold(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return R.read_threshold_alerts(feed_events(spark, data_dir, tz), tz)


def grant_revoke_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.grant_revoke_pairs(feed_events(spark, data_dir))


def source_system_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.source_system_health(N.parse_messages(T.read_feed(spark, data_dir)))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_accounts(feed_events(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.arrival_delay_quantiles(feed_events(spark, data_dir))


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.heavy_hitter_accounts(feed_events(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str, lateness_ms: int = S.HOUR_MS) -> DataFrame:
    # Written once: the report reads these columns twice, and neither time parses the messages again.
    arrivals = feed_events(spark, data_dir).select("msg_id", "interface_no", "arrival_time", "ts_ms")
    return R.late_message_report(K.append_run(arrivals, K.run_folder(spark, "arrivals")), lateness_ms)


def duplicate_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_value_report(N.parse_messages(T.read_feed(spark, data_dir)))


def alias_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alias_usage_report(T.read_feed(spark, data_dir))


def unknown_key_proposals(spark: SparkSession, data_dir: str, aliases: dict = FIELD_ALIASES) -> DataFrame:
    """JSON keys of the feed that no list of spellings has, and the field that each most probably supplies."""
    # Written once: the report reads the keys several times, and they take a few bytes each.
    keys = K.append_run(E.message_keys(T.read_feed(spark, data_dir), aliases), K.run_folder(spark, "message-keys"))
    return E.unknown_key_proposals(keys, aliases)


def feed_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = N.typed_events(X.parse_cells(T.spread_small_input(T.read_archive(spark, data_dir))))
    return R.feed_archive_reconciliation(feed_events(spark, data_dir), archive)


# ----------------------------------------------------------------- investigations


def _archived(spark: SparkSession, data_dir: str, cells_arrive: bool) -> DataFrame:
    """Accepted events of all archive cells.

    cells_arrive: take a cell's time for the arrival of its message, so that times far ahead of it are rejected.
    """
    cells = T.spread_small_input(T.read_archive(spark, data_dir)).select("value", *(
        [F.col("cell_time").alias("arrival_time")] if cells_arrive else []))
    return N.typed_events(N.parse_messages(cells, keep=("arrival_time",))).drop("arrival_time")


def _history(spark: SparkSession, data_dir: str, cells_arrive: bool) -> DataFrame:
    """Accepted events of the feed and of all archive cells (see ``_archived``)."""
    return feed_events(spark, data_dir).drop("msg_id", "arrival_time").unionByName(_archived(spark, data_dir, cells_arrive))


def privileged_grant_outside_hours(spark: SparkSession, data_dir: str, tz: str = "UTC", admin_roles=("admin", "dba")) -> DataFrame:
    return V.privileged_grants_outside_hours(feed_events(spark, data_dir, tz), T.read_watchlist(spark, data_dir), admin_roles)


def dormant_account_login(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    # Written once, as the search reads both sides several times.
    columns = ["user_id", "interface_no", "result", "event_time", "ts_ms", "is_login_family", "is_auth_family", "is_access_family"]
    events = K.append_run(feed_events(spark, data_dir).select("msg_id", *columns), K.run_folder(spark, "feed-activity"))
    archived = K.append_run(_archived(spark, data_dir, cells_arrive=False).select(columns), K.run_folder(spark, "archived-activity"))
    return V.dormant_account_logins(events, events.drop("msg_id").unionByName(archived), days)


def login_after_failures(spark: SparkSession, data_dir: str, threshold: int = 8) -> DataFrame:
    return V.logins_after_failures(feed_events(spark, data_dir), threshold)


def role_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.role_holdings(_history(spark, data_dir, cells_arrive=True))


def grant_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account whose roles go back, directly or through other accounts, to grants by a watched account."""
    watchlist = T.read_watchlist(spark, data_dir)
    return C.grant_chains(C.grants_by_name(_history(spark, data_dir, cells_arrive=True), watchlist), watchlist)


def table_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.table_access_review(feed_events(spark, data_dir), T.read_staff(spark, data_dir))


def event_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All events of the feed and the archive, merged into a table by month; an event stands there once.

    With ``output_dir``, a run adds to the history that earlier runs left there, even of messages that both stores have
    since dropped. Only months with messages in either store are rewritten, so a repeated run changes nothing.
    """
    path = os.path.join(output_dir or K.run_folder(spark, "event-history"), "event_history")
    events = K.append_run(H.event_history(T.spread_small_input(T.read_feed(spark, data_dir)), T.read_archive(spark, data_dir)),
                          K.run_folder(spark, "merged-events"))
    if T.exists(spark, path):
        months = [row.month for row in events.select("month").distinct().collect()]
        known = spark.read.schema(events.schema).parquet(path).where(F.col("month").isin(months))
        # Written aside first: a table can't be read while its folders are replaced.
        events = K.append_run(H.merge_history(events, known), K.run_folder(spark, "merged-events"))
    K.replace_parts(events, path, "month")
    return spark.read.schema(events.schema).parquet(path).select(*H.HISTORY_COLUMNS)


def unusual_activity_ranking(spark: SparkSession, data_dir: str, days: int = 7, most: int = 20) -> DataFrame:
    """The most unusual activities of each of the last ``days`` days, judged by each account's habits before them."""
    history = H.event_history(T.spread_small_input(T.read_feed(spark, data_dir)), T.read_archive(spark, data_dir))
    rows = K.append_run(B.activities(history), K.run_folder(spark, "activities"))
    since = F.lit(B.new_since(rows.select(F.col("first_time").alias("event_time")), days))
    return B.unusual_activities(rows.where(F.col("day") < since), rows.where(F.col("day") >= since), most)


def shared_address_logins(spark: SparkSession, data_dir: str, threshold: int = 8) -> DataFrame:
    """Addresses and days on which more than ``threshold`` accounts logged in within an hour, at the gateways or inside."""
    gateways = N.typed_events(N.parse_messages(T.spread_small_input(T.read_table(spark, data_dir, "gateway_feed"))))
    logins = G.address_logins(feed_events(spark, data_dir).unionByName(gateways))
    return G.shared_addresses(K.append_run(logins, K.run_folder(spark, "address-logins")), threshold)


# ----------------------------------------------------------------- thresholds and delays


def rule_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule and day, how long after a violation its verdict was written."""
    # Written once: the report reads the violations several times, and they are few beside all verdicts.
    violations = K.append_run(_verdicts(spark, data_dir).where("isViolations = 1"), K.run_folder(spark, "violations"))
    return Y.rule_latency(violations, T.read_table(spark, data_dir, "batch_log"))


def threshold_backtest(spark: SparkSession, data_dir: str, factors=(0.5, 1, 2, 4)) -> DataFrame:
    """How many alerts each threshold rule would have raised at other thresholds."""
    settings = S.RuleSettings()
    return U.alerts_by_threshold(_summary_events(spark, data_dir), audit.counting_rules(settings), settings.large_read_threshold, factors)


def rule_table_rebuild(spark: SparkSession, data_dir: str, rule: str = "hourly_login_failures", threshold: int = 5,
                       first_day: str = "2026-10-16", last_day: str = "2026-11-15", output_dir: str | None = None) -> DataFrame:
    """Rewrite the days from ``first_day`` to ``last_day`` of a rule's table after its threshold changed; the whole table.

    The table lies in ``output_dir``, by day, and is filled with the rule's default threshold if it isn't there yet.
    """
    path = os.path.join(output_dir or K.run_folder(spark, "rule-table"), S.VERDICT_TABLES[rule])
    events, rules = _summary_events(spark, data_dir), audit.counting_rules()
    if not T.exists(spark, path):
        K.replace_parts(U.verdicts_at(rule, None, events, rules), path, "day")
    changed = U.verdicts_at(rule, threshold, events, rules)
    K.replace_parts(changed.where(F.col("day").between(first_day, last_day)), path, "day")
    return spark.read.schema(changed.schema).parquet(path).select(*changed.columns)


# ----------------------------------------------------------------- archive


def archive_month_scan(spark: SparkSession, data_dir: str, month: str | None = None, as_of=None) -> DataFrame:
    return T.scan_archive(T.read_archive(spark, data_dir), month, as_of)


def _month_cells(spark: SparkSession, data_dir: str, month: str | None, as_of) -> DataFrame:
    return X.parse_cells(T.spread_small_input(archive_month_scan(spark, data_dir, month, as_of)))


@appends_to("access_extract")
def access_extract(spark: SparkSession, data_dir: str, month: str | None = None, as_of=None,
                   tz: str = "UTC") -> DataFrame:
    return X.access_extract(_month_cells(spark, data_dir, month, as_of), tz)


@appends_to("authorization_extract")
def authorization_extract(spark: SparkSession, data_dir: str, month: str | None = None, as_of=None,
                          tz: str = "UTC") -> DataFrame:
    return X.authorization_extract(_month_cells(spark, data_dir, month, as_of), tz)


def monthly_extracts(spark: SparkSession, data_dir: str, as_of=None, tz: str = "UTC",
                     output_dir: str | None = None) -> DataFrame:
    """Write last month's data-access and authorization extracts; return their row counts.

    The month's cells are scanned and parsed once (kept for both writes). Each table has a part per month; a
    rerun replaces the month's part.
    """
    month = T.month_before(as_of)
    out = output_dir or K.run_folder(spark, f"monthly-extracts-{month}")
    cells = _month_cells(spark, data_dir, month, None).persist(StorageLevel.MEMORY_AND_DISK)
    targets = {"access_extract": X.access_extract(cells, tz),
               "authorization_extract": X.authorization_extract(cells, tz)}
    paths = {name: f"{out}/{name}/month={month}" for name in targets}
    K.write_tables({paths[name]: df for name, df in targets.items()}, mode="overwrite")
    cells.unpersist()
    counts = [spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("target"), "rows") for name in targets]
    return counts[0].unionByName(counts[1])


def archive_reaudit(spark: SparkSession, data_dir: str, month: str | None = None, as_of=None,
                    output_dir: str | None = None) -> DataFrame:
    """Re-run all rules over one archived month (latest version of each cell) and write the verdicts.

    The row key stands in for the message id; there is no arrival time.
    """
    month = month or T.month_before(as_of)
    out = output_dir or K.run_folder(spark, f"archive-reaudit-{month}")
    cells = X.latest_cells(archive_month_scan(spark, data_dir, month))
    parsed = N.parse_messages(cells.withColumnRenamed("row_key", "msg_id"), keep=("msg_id",))
    events = N.typed_events(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    outputs = audit.run_rules(events, T.read_staff(spark, data_dir), T.read_watchlist(spark, data_dir))
    paths = {rule: f"{out}/{S.VERDICT_TABLES[rule]}/month={month}" for rule in outputs}
    K.write_tables({paths[rule]: df for rule, df in outputs.items()}, mode="overwrite")
    events.unpersist()
    written = {rule: spark.read.parquet(path) for rule, path in paths.items()}
    return audit.rule_totals(written)
