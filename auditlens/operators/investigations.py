"""Questions that security teams ask of the audit log: signs of misuse, and who holds or uses what.

Inputs are accepted events (``normalize.typed_events``); copies are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions.columns import long_sum
from auditlens.operators.authorization_rules import auth_scope
from auditlens.operators.login_rules import login_scope, off_hours
from auditlens.operators.normalize import one_per_message


def named_roles(column: str = "target_roleids") -> Column:
    """The roles named in a text: the strings of a JSON array, or else the text itself."""
    parsed = f"try_parse_json({column})"
    return F.expr(f"""CASE WHEN schema_of_variant({parsed}) LIKE 'ARRAY%'
        THEN transform(filter(CAST({parsed} AS ARRAY<VARIANT>), role -> schema_of_variant(role) = 'STRING'), role -> CAST(role AS STRING))
        ELSE array({column}) END""")


def privileged_grants_outside_hours(events: DataFrame, watchlist: DataFrame, roles=("admin", "dba")) -> DataFrame:
    """Grants of admin roles outside working hours by watched accounts, known by name or number."""
    watched = watchlist.select(F.explode(F.array("username", F.col("user_id").cast("string"))).alias("_key")).distinct()
    grants = auth_scope(events).where(off_hours(F.col("local_hour")) & (F.col("opra_type") == "add"))
    grants = one_per_message(grants.where(F.arrays_overlap(named_roles(), F.array(*map(F.lit, roles)))).select(
        "msg_id", "event_time", "interface_no", "raw_user_id", "target_userid", "target_roleids"))
    return grants.join(watched, F.col("raw_user_id") == F.col("_key"), "left_semi")


def dormant_account_logins(events: DataFrame, history: DataFrame, days: int = 30, bucket_ms: int = S.DAY_MS) -> DataFrame:
    """Logins by accounts without any activity in the ``days`` before.

    history: accepted events of all sources. The latest earlier activity is found within the login's time bucket, or
    else carried over from the account's earlier buckets, so that a busy account is spread over many tasks.
    """
    bucket = F.floor(F.col("ts_ms") / bucket_ms).alias("_bucket")
    logins = one_per_message(events.where("is_login_family AND user_id != ''").select(
        "msg_id", "user_id", "interface_no", "result", "event_time", "ts_ms", bucket))
    active = (history.where("(is_login_family OR is_auth_family OR is_access_family) AND user_id != ''")
              .select("user_id", "ts_ms", bucket).distinct())
    per_bucket = active.groupBy("user_id", "_bucket").agg(F.max("ts_ms").alias("_latest"))
    marks = per_bucket.unionByName(logins.select("user_id", "_bucket", F.lit(None).cast("long").alias("_latest")).distinct())
    earlier = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.groupBy("user_id", "_bucket").agg(F.max("_latest").alias("_latest")).select(
        "user_id", "_bucket", F.max("_latest").over(earlier).alias("_before"))
    both = logins.withColumn("_active", F.lit(None).cast("long")).unionByName(
        active.withColumn("_active", F.col("ts_ms")), allowMissingColumns=True)
    within = Window.partitionBy("user_id", "_bucket").orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, -1)
    found = (both.withColumn("_within", F.max("_active").over(within)).where(F.col("msg_id").isNotNull())
             .join(carried, ["user_id", "_bucket"]).withColumn("_last", F.greatest("_within", "_before")))
    return (found.where(F.col("_last").isNull() | (F.col("_last") < F.col("ts_ms") - days * S.DAY_MS))
            .select("msg_id", "user_id", "interface_no", "result", "event_time", F.timestamp_millis("_last").alias("last_activity")))


def logins_after_failures(events: DataFrame, threshold: int = 8, window_ms: int = S.HOUR_MS) -> DataFrame:
    """Successful logins after more than ``threshold`` failures within the window and since the last success.

    An account's history is cut into buckets of one window, each with the bucket before it as context.
    """
    rows = one_per_message(login_scope(events).where(F.col("result").isin("fail", "success")).select(
        "msg_id", "user_id", "interface_no", "ip", "event_time", "ts_ms", "result"))
    rows = rows.withColumn("_own", F.floor(F.col("ts_ms") / window_ms))
    rows = rows.select("*", F.explode(F.array("_own", F.col("_own") + 1)).alias("_bucket"))
    ordered = Window.partitionBy("user_id", "_bucket").orderBy("ts_ms", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    series = rows.withColumn("_series", F.coalesce(F.count_if(F.col("result") == "success").over(ordered), F.lit(0)))
    recent = Window.partitionBy("user_id", "_bucket", "_series").orderBy("ts_ms").rangeBetween(1 - window_ms, 0)
    failed = F.when(F.col("result") == "fail", F.col("event_time"))
    return (series.select("*", F.count(failed).over(recent).alias("failures"), F.min(failed).over(recent).alias("first_failure"))
            .where((F.col("result") == "success") & (F.col("_bucket") == F.col("_own")) & (F.col("failures") > threshold))
            .select("msg_id", "user_id", "interface_no", "ip", "event_time", "failures", "first_failure"))


def role_holdings(history: DataFrame) -> DataFrame:
    """Who holds which role now: pairs of user and role whose latest event is a grant; revocations win ties."""
    events = history.where("is_auth_family AND opra_type IN ('add', 'del') AND target_userid != ''").select(
        "target_userid", F.explode(named_roles()).alias("role"), "event_time", "user_id", (F.col("opra_type") == "del").alias("_revoked"))
    at_once = events.where("role != ''").groupBy("target_userid", "role", "event_time").agg(
        F.max("_revoked").alias("_revoked"), F.min("user_id").alias("granted_by"))
    latest = at_once.groupBy("target_userid", "role").agg(F.max(F.struct("event_time", "_revoked", "granted_by")).alias("_last"))
    return latest.where("NOT _last._revoked").select(
        "target_userid", "role", F.col("_last.event_time").alias("granted_at"), F.col("_last.granted_by").alias("granted_by"))


def table_access_review(events: DataFrame, staff: DataFrame) -> DataFrame:
    """Per database table and account: what it did there, and whether it is still active staff."""
    used = one_per_message(events.where("is_access_family AND event_table_name != '' AND user_id != ''").select(
        "msg_id", F.col("event_database_name").alias("database_name"), F.col("event_table_name").alias("table_name"), "user_id",
        "data_class_num", "affect_num", "opra_type", "event_time"))
    is_read, is_change = F.col("opra_type").isin("select", "export"), F.col("opra_type").isin("insert", "update", "delete", "delect")
    per_user = used.groupBy("database_name", "table_name", "user_id").agg(
        F.coalesce(F.min(F.when(F.col("data_class_num") > 0, F.col("data_class_num"))), F.lit(0)).alias("data_class"),
        F.count_if(is_read).alias("reads"), F.coalesce(long_sum(F.when(is_read, F.col("affect_num"))), F.lit(0)).alias("rows_read"),
        F.count_if(is_change).alias("changes"), F.max("event_time").alias("last_access"))
    status = staff.groupBy(F.col("username").alias("user_id")).agg(
        F.when(F.max(F.coalesce(F.col("hr_status") == "A", F.lit(False))), "active").otherwise("inactive").alias("staff_status"))
    return per_user.join(status, "user_id", "left").select(
        "database_name", "table_name", "user_id", "data_class", "reads", "rows_read", "changes", "last_access",
        F.coalesce("staff_status", F.lit("unknown")).alias("staff_status"))
