"""Reports over the feed and over the rules' verdicts.

Aggregations are written so that one busy account or producer is combined map-side
(partial aggregation) before any shuffle on it, and ranked lists use a two-level
top-k so that no single task ranks all accounts of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions import aliases as A
from auditlens.functions import columns as C
from auditlens.operators.normalize import json_levels, one_per_message

# --------------------------------------------------------------------------- verdicts


def verdict_rows(outputs: dict) -> DataFrame:
    """Union of per-event rule outputs as (rule, family, msg_id, user_id, send_to, ts_ms, isViolations).

    ``user_id`` and ``send_to`` are split from the raw user id for every rule, also
    for rules whose output keeps the raw id.
    """
    parts = []
    for rule, df in outputs.items():
        family = ("login" if rule in S.LOGIN_RULES else "auth" if rule in S.AUTH_RULES else "access")
        if "send_to" in df.columns:
            user, send_to = F.col("user_id"), F.col("send_to")
        else:
            user, send_to = C.split_actor(F.col("user_id"))
        parts.append(df.select(
            F.lit(rule).alias("rule"), F.lit(family).alias("family"), F.col("msg_id").cast("string").alias("msg_id"),
            user.alias("user_id"), send_to.alias("send_to"),
            F.col("timestamp").cast("bigint").alias("ts_ms"), F.col("isViolations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", C.utc_day(F.col("ts_ms")).alias("day"),
                      F.timestamp_millis(F.col("ts_ms")).alias("event_time"))


def violation_daily_summary(verdicts: DataFrame) -> DataFrame:
    """Evaluated and flagged events per rule and UTC day."""
    return (verdicts.groupBy("rule", "day")
            .agg(F.count(F.lit(1)).alias("evaluated"), F.sum("isViolations").cast("long").alias("violations")))


def user_risk_profile(verdicts: DataFrame) -> DataFrame:
    """Per flagged account: violations per family, distinct rules violated, first and last violation."""
    v = verdicts.where((F.col("isViolations") == 1) & (F.col("user_id") != ""))
    fam = lambda f: F.sum(F.when(F.col("family") == f, 1).otherwise(0)).cast("long")
    return v.groupBy("user_id").agg(
        fam("login").alias("login_violations"), fam("auth").alias("auth_violations"),
        fam("access").alias("access_violations"),
        F.size(F.collect_set("rule")).cast("int").alias("rules_violated"),
        F.min("event_time").alias("first_violation"), F.max("event_time").alias("last_violation"))


def top_flagged_users(verdicts: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` most-flagged accounts of each UTC day (ties: user_id ascending)."""
    per_user = (verdicts.where(F.col("user_id") != "").groupBy("day", "user_id")
                .agg(F.sum("isViolations").cast("long").alias("violations"))
                .where(F.col("violations") > 0))
    order = [F.desc("violations"), F.asc("user_id")]
    # Exact two-level top-k: the day's top k lies within the union of the top k of
    # each hash slice, so no task ranks every account of a day.
    sliced = per_user.withColumn("_slice", F.pmod(F.xxhash64("user_id"), F.lit(spread)))
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy("day", "_slice").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k).drop("_r", "_slice")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "user_id", "violations")


def recipient_alert_digest(verdicts: DataFrame) -> DataFrame:
    """Violations per alert recipient, UTC day and rule, with the number of distinct users."""
    v = verdicts.where((F.col("isViolations") == 1) & (F.col("send_to") != ""))
    return v.groupBy("send_to", "day", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.countDistinct("user_id").alias("users"))


def failure_incidents(hourly: DataFrame) -> DataFrame:
    """Login failures of the hourly counter grouped by user and incident tag."""
    f = hourly.where(F.col("result") == "fail").select(
        "user_id", "abnormal_tag", "login_fail_count", "isViolations",
        F.timestamp_millis(F.col("timestamp").cast("bigint")).alias("event_time"))
    return f.groupBy("user_id", "abnormal_tag").agg(
        F.count(F.lit(1)).alias("failures"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"), F.max("login_fail_count").alias("max_count"),
        F.sum("isViolations").cast("long").alias("violations"))


# --------------------------------------------------------------------------- accounts


def _family_counts():
    return [F.sum(F.col(f"is_{f}_family").cast("int")).cast("long").alias(f"{n}_events")
            for f, n in (("login", "login"), ("auth", "auth"), ("access", "access"))]


def routed(events: DataFrame) -> DataFrame:
    """Events that belong to at least one family (login, authorization, data access)."""
    return events.where(F.col("is_login_family") | F.col("is_auth_family") | F.col("is_access_family"))


def departed_staff_activity(events: DataFrame, staff: DataFrame) -> DataFrame:
    """All activity of accounts the directory lists only with a status other than exactly 'A'."""
    departed = (staff.groupBy("username")
                .agg(F.max(F.coalesce(F.col("hr_status") == "A", F.lit(False))).alias("_active"))
                .where(~F.col("_active")).select(F.col("username")))
    per_msg = one_per_message(routed(events).where(F.col("has_user")).select(
        "msg_id", "user_id", "is_login_family", "is_auth_family", "is_access_family", "event_time"))
    # Totals come before the join, so that a busy account is one row there.
    per_user = per_msg.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), *_family_counts(),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    return per_user.join(departed, F.col("user_id") == F.col("username"), "left_semi")


def watchlist_activity(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Daily activity of watched database, OS and key-object accounts (types 2 and 3).

    An event belongs to an account when its raw user id equals the account's name or
    its number; both spellings become rows of one equi-join key.
    """
    watched = watchlist.where(F.col("user_type").isin(2, 3))
    keys = watched.select("user_id", "user_type", F.explode(F.array_compact(F.array(
        F.col("username"), F.col("user_id").cast("string")))).alias("_key")).distinct()
    per_msg = one_per_message(routed(events).select(
        "msg_id", "raw_user_id", "is_login_family", "is_auth_family", "is_access_family", "abnormal",
        C.utc_day(F.col("ts_ms")).alias("day")))
    joined = per_msg.join(keys, F.col("raw_user_id") == F.col("_key"), "inner")
    per_account_msg = joined.dropDuplicates(["user_id", "msg_id"])
    return per_account_msg.groupBy("user_id", "user_type", "day").agg(
        F.count(F.lit(1)).alias("events"), *_family_counts(),
        F.sum((F.col("abnormal") != "").cast("int")).cast("long").alias("abnormal_events"))


def read_threshold_alerts(events: DataFrame, tz: str = "UTC", history_days: int = 30, min_days: int = 7,
                          sigmas: float = 3.0, min_reads: int = 10) -> DataFrame:
    """Learn each account's normal daily sensitive reads and flag days far above it.

    The baseline of a day is the mean and standard deviation of the account's daily
    read count over its previous ``history_days`` active days. A day is flagged when
    the account has at least ``min_days`` of history and its reads exceed
    ``max(mean + sigmas * stddev, min_reads)``.
    """
    scope = events.where(F.col("is_access_family") & (F.lower(F.col("infotype")) == "sensitivelog")
                         & (F.col("opra_type") == "select") & F.col("has_user"))
    per_msg = one_per_message(scope.select("msg_id", "user_id", "affect_num",
                                           F.to_date(C.local_time(F.col("ts_ms"), tz)).alias("day")))
    daily = per_msg.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("reads"),
                                                   C.long_sum(F.col("affect_num")).alias("rows_read"))
    hist = Window.partitionBy("user_id").orderBy("day").rowsBetween(-history_days, -1)
    scored = daily.select(
        "*", F.count(F.lit(1)).over(hist).alias("history_days"),
        F.avg("reads").over(hist).alias("baseline_mean"),
        F.coalesce(F.stddev_pop("reads").over(hist), F.lit(0.0)).alias("baseline_std"))
    limit = F.greatest(F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"), F.lit(float(min_reads)))
    flag = (F.col("history_days") >= min_days) & (F.col("reads") > limit)
    return scored.select("user_id", "day", "reads", "rows_read", "history_days", "baseline_mean", "baseline_std",
                         F.when(F.col("history_days") >= min_days, limit).alias("threshold"),
                         F.when(flag, 1).otherwise(0).alias("isViolations"))


# --------------------------------------------------------------------------- feed health


def source_system_health(parsed: DataFrame) -> DataFrame:
    """Per producer and UTC arrival day: messages, rejected, per-family and unrouted accepted messages."""
    ok = F.col("reject_reason").isNull()
    per_msg = one_per_message(parsed.select(
        "msg_id", F.when(F.col("is_object"), F.col("interface_no")).otherwise(F.lit("")).alias("interface_no"),
        C.utc_day(F.unix_millis(F.col("arrival_time"))).alias("day"), ok.alias("_ok"),
        "is_login_family", "is_auth_family", "is_access_family"))
    fam = lambda c: F.sum((F.col("_ok") & F.col(c)).cast("int")).cast("long")
    any_family = F.col("is_login_family") | F.col("is_auth_family") | F.col("is_access_family")
    return per_msg.groupBy("interface_no", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum((~F.col("_ok")).cast("int")).cast("long").alias("rejected"),
        fam("is_login_family").alias("login_events"), fam("is_auth_family").alias("auth_events"),
        fam("is_access_family").alias("access_events"),
        F.sum((F.col("_ok") & ~any_family).cast("int")).cast("long").alias("unrouted"))


def approx_distinct_accounts(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per producer and UTC day (HyperLogLog++), over routed events.

    Distinct counting ignores copies, so no de-duplication shuffle is needed.
    """
    e = routed(events).where(F.col("user_id") != "").select(
        "interface_no", C.utc_day(F.col("ts_ms")).alias("day"), "user_id")
    return e.groupBy("interface_no", "day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_accounts"))


def arrival_delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact message count and approximate p50/p95/p99 of arrival delay (seconds) per producer,
    over routed events."""
    per_msg = one_per_message(routed(events).select(
        "msg_id", "interface_no",
        ((F.unix_micros(F.col("arrival_time")) - F.col("ts_ms") * 1000) / F.lit(1e6)).alias("delay_s")))
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    agg = per_msg.groupBy("interface_no").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select("interface_no", "events", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p95"), F.col("_q")[2].cast("double").alias("p99"))


def heavy_hitter_accounts(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts producing at least ``min_share`` of all routed events with a user (exact counts)."""
    per_msg = one_per_message(routed(events).where(F.col("user_id") != "").select("msg_id", "user_id"))
    per_user = per_msg.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_msg.select(F.count(F.lit(1))).scalar()
    hot = per_user.where(F.col("n") >= F.lit(min_share) * total)
    return hot.select("user_id", F.col("n").cast("double").alias("approx_events"),
                      (F.col("n") / total).cast("double").alias("share"))


def late_message_report(events: DataFrame, lateness_ms: int = S.HOUR_MS, bucket_ms: int = S.MINUTE_MS) -> DataFrame:
    """Messages a stream with the given lateness would drop, per producer and UTC arrival day.

    A message is late when its event time is earlier than the greatest event time of
    all messages before it in arrival order, minus the lateness. The running maximum
    is computed per arrival-time bucket (one minute by default), carried from bucket to
    bucket within a day, and from day to day: a task holds one bucket of the feed, the
    buckets of one day, or one row per day.
    """
    per_msg = one_per_message(events.select(
        "msg_id", "interface_no", "arrival_time", "ts_ms",
        F.floor(F.unix_millis(F.col("arrival_time")) / F.lit(bucket_ms)).cast("long").alias("_b")))
    order = Window.partitionBy("_b").orderBy("arrival_time", "msg_id")
    local = per_msg.select("*", F.max("ts_ms").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_lmax"))
    per_bucket = per_msg.groupBy("_b").agg(F.max("ts_ms").alias("_bmax"))
    per_bucket = per_bucket.withColumn("_day", F.floor(F.col("_b") * bucket_ms / S.DAY_MS))
    earlier = (Window.unboundedPreceding, -1)
    per_day = per_bucket.groupBy("_day").agg(F.max("_bmax").alias("_dmax")).select(
        "_day", F.max("_dmax").over(Window.orderBy("_day").rowsBetween(*earlier)).alias("_days_max"))
    carried = per_bucket.join(per_day, "_day").select("_b", F.greatest("_days_max", F.max("_bmax").over(
        Window.partitionBy("_day").orderBy("_b").rowsBetween(*earlier))).alias("_prev_max"))
    joined = local.join(carried, "_b", "inner")
    before = F.greatest(F.col("_lmax"), F.col("_prev_max"))
    behind = before - F.col("ts_ms")
    late = F.coalesce(behind > F.lit(int(lateness_ms)), F.lit(False))
    rows = joined.select("interface_no", C.utc_day(F.unix_millis(F.col("arrival_time"))).alias("day"),
                         late.alias("_late"), (behind / 1000.0).alias("_behind_s"))
    return rows.groupBy("interface_no", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("_late").cast("int")).cast("long").alias("late"),
        F.max(F.when(F.col("_late"), F.col("_behind_s"))).cast("double").alias("max_behind_s"))


# The duplicate report stated in SQL (DuckDB dialect): the producer is the first
# non-empty root spelling of the interface field, '' for values that are not objects.
DUPLICATE_VALUE_SQL = """
WITH rows AS (
  SELECT msg_id, value,
         CASE WHEN try(json_type(value)) = 'OBJECT' THEN coalesce(
           nullif(json_extract_string(value, '$.interfaceNo'), ''),
           nullif(json_extract_string(value, '$.interfaceId'), ''),
           nullif(json_extract_string(value, '$.interfaceid'), ''),
           nullif(json_extract_string(value, '$.interface'), ''),
           nullif(json_extract_string(value, '$.interfaceno'), ''),
           nullif(json_extract_string(value, '$.interfaceNO'), ''),
           nullif(json_extract_string(value, '$.Interface'), ''), '') ELSE '' END AS interface_no
  FROM audit_feed
), per_value AS (
  SELECT interface_no, value, count(*) AS n_rows, count(DISTINCT msg_id) AS n_msgs
  FROM rows GROUP BY interface_no, value
)
SELECT interface_no, sum(n_rows)::BIGINT AS feed_rows, sum(n_msgs)::BIGINT AS messages,
       (sum(n_rows) - sum(n_msgs))::BIGINT AS redelivered,
       sum(CASE WHEN value IS NOT NULL THEN n_msgs - 1 ELSE 0 END)::BIGINT AS retried
FROM per_value GROUP BY interface_no
"""


def duplicate_value_report(parsed: DataFrame) -> DataFrame:
    """Per producer: rows, distinct messages, redeliveries and producer retries (repeated values).

    Messages are compared by digest, so their text isn't shuffled.
    """
    rows = parsed.select("msg_id", F.sha2("origin_content", 256).alias("value"),
                         F.when(F.col("is_object"), F.col("interface_no")).otherwise(F.lit("")).alias("interface_no"))
    per_msg = rows.groupBy("interface_no", "msg_id", "value").agg(F.count(F.lit(1)).alias("_copies"))
    per_value = per_msg.groupBy("interface_no", "value").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_msgs"))
    retried = F.when(F.col("value").isNotNull(), F.col("_msgs") - 1).otherwise(F.lit(0))
    agg = per_value.groupBy("interface_no").agg(
        F.sum("_rows").cast("long").alias("feed_rows"), F.sum("_msgs").cast("long").alias("messages"),
        F.sum(retried).cast("long").alias("retried"))
    return agg.select("interface_no", "feed_rows", "messages",
                      (F.col("feed_rows") - F.col("messages")).alias("redelivered"), "retried")


def alias_usage_report(feed: DataFrame) -> DataFrame:
    """Per producer, which key spellings supply each parsed field ('Base.userid', ...)."""
    lv = json_levels(feed, "value", ["msg_id"])

    def used(level, keys):
        return F.coalesce(*[F.when(F.coalesce(lv.value(level, k), F.lit("")) != "", F.lit(k)) for k in keys])

    parent_path = {
        "root": None,
        "base": used("root", A.BASE_KEYS),
        "operation": used("root", A.OPERATION_KEYS),
        "optional": used("root", A.OPTIONAL_KEYS),
        "act": F.concat(used("root", A.OPERATION_KEYS), F.lit("."), used("operation", A.ACT_KEYS)),
    }
    pairs = []
    for name, (parent, keys) in A.FIELD_ALIASES.items():
        key = used(parent, keys)
        path = key if parent_path[parent] is None else F.concat(parent_path[parent], F.lit("."), key)
        pairs.append(F.struct(F.lit(name).alias("field"), path.alias("key_path")))
    interface = lv.pick("root", A.FIELD_ALIASES["interface_no"][1])
    per_msg = one_per_message(lv.df.where(F.col("is_object")).select(
        "msg_id", interface.alias("interface_no"),
        F.array_compact(F.array(*[F.when(p["key_path"].isNotNull(), p) for p in pairs])).alias("_used")))
    exploded = per_msg.select("interface_no", F.inline("_used"))
    return exploded.groupBy("interface_no", "field", "key_path").agg(F.count(F.lit(1)).alias("messages"))


def feed_archive_reconciliation(feed_events: DataFrame, archive_events: DataFrame) -> DataFrame:
    """Per month and producer: message identities seen only in the feed, only in the archive, or in both."""
    def ids(df, bit):
        return df.where(F.col("original_logid") != "").select("interface_no", "original_logid", "ts_ms",
                                                               F.lit(bit).alias("_src"))
    both = ids(feed_events, 1).unionByName(ids(archive_events, 2))
    per_id = both.groupBy("interface_no", "original_logid").agg(
        F.min("ts_ms").alias("_first"), F.bit_or("_src").alias("_seen"))
    month = F.date_format(C.local_time(F.col("_first"), "UTC"), "yyyyMM")
    return per_id.groupBy(month.alias("month"), "interface_no").agg(
        F.sum((F.col("_seen") == 1).cast("int")).cast("long").alias("feed_only"),
        F.sum((F.col("_seen") == 2).cast("int")).cast("long").alias("archive_only"),
        F.sum((F.col("_seen") == 3).cast("int")).cast("long").alias("both"))


def grant_revoke_pairs(events: DataFrame, horizon_ms: int = S.DAY_MS) -> DataFrame:
    """Pair each grant ('add') with the earliest revocation ('del') of the same roles for the same
    target within ``horizon_ms`` after it.

    Rows are split by (target, day of event time); a revocation is also copied into
    the previous day, so each grant finds its candidates in its own partition.
    """
    scope = events.where(F.col("is_auth_family") & F.col("opra_type").isin("add", "del"))
    per_msg = one_per_message(scope.select("msg_id", "user_id", "target_userid", "target_roleids", "ts_ms",
                                           "event_time", (F.col("opra_type") == "del").alias("_is_revoke")))
    day = F.floor(F.col("ts_ms") / F.lit(int(horizon_ms))).cast("long")
    spread = per_msg.select("*", F.explode(F.when(F.col("_is_revoke"), F.array(day, day - 1))
                                           .otherwise(F.array(day))).alias("_b"))
    # Scan each partition backwards in time: the nearest revoke already seen is the
    # earliest later one (a running frame, linear in the partition). Grants come
    # before revokes of the same millisecond, since a revoke must be strictly later.
    backwards = Window.partitionBy("target_userid", "target_roleids", "_b").orderBy(
        F.col("ts_ms").desc(), F.col("_is_revoke").asc(), F.col("msg_id").desc())
    revoke = F.when(F.col("_is_revoke"), F.struct("ts_ms", "msg_id", "user_id", "event_time"))
    nxt = F.last(revoke, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    grants = spread.select("*", nxt.alias("_r")).where(~F.col("_is_revoke") & (F.col("_b") == day))
    ok = F.col("_r").isNotNull() & (F.col("_r.ts_ms") <= F.col("ts_ms") + F.lit(int(horizon_ms)))
    r = lambda f: F.when(ok, F.col("_r." + f))
    return grants.select(
        F.col("msg_id").alias("grant_msg_id"), F.col("user_id").alias("grant_user_id"), "target_userid",
        "target_roleids", F.col("event_time").alias("grant_time"), r("msg_id").alias("revoke_msg_id"),
        r("user_id").alias("revoke_user_id"), r("event_time").alias("revoke_time"),
        ((r("ts_ms") - F.col("ts_ms")) / 1000.0).cast("double").alias("seconds_open"))
