"""Streaming jobs: land the feed, normalise it, and run audit rules continuously.

Each job reads the feed folder as a stream, runs until the available input is
processed (``availableNow``), and returns what its tables hold. In production the same objects run with
one-minute micro-batches (``trigger={"processingTime": "1 minute"}``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.operators import normalize as N
from auditlens.plans.audit import rule_totals
from auditlens.sources import sinks as K
from auditlens.sources import tables as T
from auditlens.streaming.landing import land, new_messages
from auditlens.streaming.runner import AuditStream, feed_stream

DRAIN = {"availableNow": True}

# What the landed raw-message table holds once the stream is drained (DuckDB dialect):
# one row per msg_id; copies of a msg_id are identical rows.
FEED_INGEST_SQL = """
SELECT DISTINCT msg_id, kafka_partition, arrival_time, msg_key, value
FROM audit_feed
"""


def _each_batch(spark: SparkSession, data_dir: str, root: str, write, trigger: dict | None) -> None:
    """Run ``write(batch, batch_id)`` on the feed stream until the available input is processed."""
    query = (feed_stream(spark, T.table_path(data_dir, "audit_feed")).writeStream.foreachBatch(write)
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(**(trigger or DRAIN)).start())
    query.awaitTermination()


def feed_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                trigger: dict | None = None) -> DataFrame:
    """Land the raw topic as a de-duplicated raw-message table (one row per msg_id).

    Copies from consumer restarts carry the same msg_id and arrival time. Each batch is compared with
    what has landed for its days of arrival, so neither a late message nor a late copy is mistaken.
    """
    root = output_dir or K.run_folder(spark, "feed-ingest")
    messages = os.path.join(root, "raw_messages")
    _each_batch(spark, data_dir, root, lambda batch, number: land(new_messages(batch, number, messages), number, messages), trigger)
    return spark.read.schema(T.FEED_SCHEMA).parquet(messages).select(T.FEED_SCHEMA.names)


def normalize_feed(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   trigger: dict | None = None) -> DataFrame:
    """Parse, route and validate the feed once per micro-batch into three tables.

    ``events``: every accepted message with all parsed fields; ``quarantine``:
    rejected messages with their reason; ``routes``: status, families, actor and
    time of every message. Each holds one row per msg_id. Returns the routes.
    """
    root = output_dir or K.run_folder(spark, "normalize-feed")
    routes = os.path.join(root, "routes")

    def write(batch: DataFrame, number: int) -> None:
        parsed = N.parse_messages(new_messages(batch, number, routes), keep=("msg_id", "arrival_time", "arrival_day")).persist()
        part = f"batch={number}"
        K.write_batch(N.typed_events(parsed), os.path.join(root, "events"), part)
        K.write_batch(parsed.where(F.col("reject_reason").isNotNull()).select(
            "msg_id", "reject_reason", F.col("origin_content").alias("value")), os.path.join(root, "quarantine"), part)
        land(N.route_messages(parsed, "arrival_day"), number, routes)
        parsed.unpersist()

    _each_batch(spark, data_dir, root, write, trigger)
    return spark.read.parquet(routes).drop("batch", "arrival_day")


def audit_stream(spark: SparkSession, data_dir: str, rules, output_dir: str | None = None,
                 lateness_ms: int | None = None, settings: S.RuleSettings = S.RuleSettings(),
                 trigger: dict | None = None, end_of_input: bool = True,
                 max_files_per_trigger: int | None = None, messages: DataFrame | None = None) -> AuditStream:
    """Run ``rules`` on the feed stream; the lookup lists are re-read every batch.

    messages: a stream with the feed's columns, such as ``read_log_stream`` gives, in place of the feed's folder.
    Running it again on the same ``output_dir`` goes on with what has arrived since.
    """
    root = output_dir or K.run_folder(spark, "audit-stream")
    dims = lambda: (T.read_staff(spark, data_dir), T.read_watchlist(spark, data_dir))
    audit = AuditStream(spark, root, rules, dims, settings, lateness_ms)
    if messages is None:
        messages = feed_stream(spark, T.table_path(data_dir, "audit_feed"), max_files_per_trigger)
    query = audit.start(messages, trigger or DRAIN)
    query.awaitTermination()
    if end_of_input:
        audit.settle()
    return audit


def _single_rule_stream(rule: str):
    def job(spark: SparkSession, data_dir: str, lateness_ms: int = 7 * S.DAY_MS,
            output_dir: str | None = None, messages: DataFrame | None = None) -> DataFrame:
        return audit_stream(spark, data_dir, [rule], output_dir, lateness_ms, messages=messages).outputs()[rule]
    job.__name__ = f"{rule}_stream"
    job.__doc__ = f"Run {rule} continuously on the feed stream, or on the stream ``messages``; all its verdicts."
    return job


login_failure_burst_stream = _single_rule_stream("login_failure_burst")
hourly_login_failures_stream = _single_rule_stream("hourly_login_failures")
daily_login_failures_stream = _single_rule_stream("daily_login_failures")
consecutive_login_failures_stream = _single_rule_stream("consecutive_login_failures")
excessive_reads_stream = _single_rule_stream("excessive_reads")
insert_burst_stream = _single_rule_stream("insert_burst")
key_object_updates_stream = _single_rule_stream("key_object_updates")


def _audit_job(default_rules, name: str):
    def job(spark: SparkSession, data_dir: str, rules=None, output_dir: str | None = None,
            messages: DataFrame | None = None) -> DataFrame:
        audit = audit_stream(spark, data_dir, list(rules or default_rules), output_dir, messages=messages)
        return rule_totals(audit.outputs())
    job.__name__ = name
    return job


login_audit = _audit_job(S.LOGIN_RULES, "login_audit")
login_audit.__doc__ = "The six login rules on the feed stream; rows and violations per rule."
authorization_audit = _audit_job(("off_hours_authorization",), "authorization_audit")
authorization_audit.__doc__ = "Authorization rules (off-hours by default) on the feed stream; totals per rule."
access_audit = _audit_job(("large_read", "excessive_reads", "insert_burst", "delete_operations", "ddl_operations",
                           "api_audit_trail"), "access_audit")
access_audit.__doc__ = "Data-access rules on the feed stream; totals per rule (key_object_updates on request)."
full_audit = _audit_job(S.ALL_RULES, "full_audit")
full_audit.__doc__ = "Any chosen rules (default all 18) over one parse of the feed stream; totals per rule."
