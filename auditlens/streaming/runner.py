"""Audit rules on the live message stream.

Every micro-batch is parsed once and landed: messages that no earlier batch holds are appended to
a table of parsed messages, and rejected ones to a quarantine table too. Rules that look at one
event at a time append their verdicts for the new messages at once.

Rules that count events keep a table by day of the event, in which each batch replaces the days that its
messages touch (see ``recount``). Every table so holds each verdict once, during the run and after any number
of runs, and a query that stops and restarts neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions.aliases import OBJECT_FIELDS
from auditlens.operators import access_rules as D
from auditlens.operators import authorization_rules as AR
from auditlens.operators import login_rules as L
from auditlens.operators import normalize as N
from auditlens.plans.audit import counting_rules
from auditlens.sources.sinks import PACKED
from auditlens.sources.tables import FEED_SCHEMA, exists
from auditlens.streaming.landing import land, new_messages
from auditlens.streaming.recount import CONTEXT_MS, recount, recount_key_object_updates


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw message feed as a stream of Parquet files with the feed's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(source))


def read_log_stream(spark: SparkSession, fmt: str = "kafka", **options) -> DataFrame:
    """Raw messages from a message bus or a file stream, as ``value STRING``.

    For Kafka pass ``kafka.bootstrap.servers``, ``subscribe`` and ``startingOffsets``;
    the feed columns are derived from the record (offset as msg_id, partition,
    timestamp as arrival time, key). Other formats must already carry the feed schema.
    """
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k.replace("__", "."), v)
    if fmt != "kafka":
        return reader.schema(FEED_SCHEMA).load()
    raw = reader.load()
    return raw.selectExpr("CAST(partition AS BIGINT) * 1000000000000 + offset AS msg_id",
                          "CAST(partition AS INT) AS kafka_partition", "timestamp AS arrival_time",
                          "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS value")


def stream_path(source: str) -> str:
    """A file source watches a folder; a single file is named by a one-file glob instead."""
    if os.path.isfile(source):
        return source[:-1] + f"[{source[-1]}]"
    return source


def single_event_rules(settings: S.RuleSettings = S.RuleSettings()) -> dict:
    """Rules that look at one event at a time, over landed events, which hold each message once."""
    st = settings
    return {
        "off_hours_login": lambda ev, staff, watch: L.off_hours_login(ev, unique=True),
        "departed_staff_login": lambda ev, staff, watch: L.departed_staff_login(ev, staff, unique=True),
        "off_hours_authorization": lambda ev, staff, watch: AR.off_hours_authorization(ev, unique=True),
        "unchanged_permission": lambda ev, staff, watch: AR.unchanged_permission(ev, unique=True),
        "key_object_authorization": lambda ev, staff, watch: AR.key_object_authorization(ev, watch, unique=True),
        "system_account_change": lambda ev, staff, watch: AR.system_account_change(ev, watch, unique=True),
        "unknown_account": lambda ev, staff, watch: AR.unknown_account(ev, staff, unique=True),
        "large_read": lambda ev, staff, watch: D.large_read(ev, st.large_read_threshold, unique=True),
        "delete_operations": lambda ev, staff, watch: D.delete_operations(ev, unique=True),
        "ddl_operations": lambda ev, staff, watch: D.ddl_operations(ev, unique=True),
        "api_audit_trail": lambda ev, staff, watch: D.api_audit_trail(ev, unique=True),
    }


def parse_for_rules(feed: DataFrame) -> DataFrame:
    """Parsed messages without the columns that no rule reads: object fields before their choice by family."""
    parsed = N.parse_messages(feed, keep=("msg_id", "arrival_time", "arrival_day"))
    return parsed.drop(*OBJECT_FIELDS, *[f"access_{name}" for name in OBJECT_FIELDS])


class AuditStream:
    """Tables of one streaming audit under ``root``.

    dimensions: () -> (staff, watchlist), read again for each batch. lateness_ms: counting rules leave out a message
    whose event time trails the largest of earlier batches by more than this; None keeps all. recount_every: batches
    between two recounts; where many messages are days late, a larger number saves work and delays verdicts.
    """

    def __init__(self, spark: SparkSession, root: str, rules, dimensions, settings: S.RuleSettings = S.RuleSettings(),
                 lateness_ms: int | None = None, concurrency: int = 4, recount_every: int = 1):
        self.spark, self.root, self.dimensions, self.settings = spark, root, dimensions, settings
        self.rules, self.lateness_ms, self.concurrency, self.recount_every = list(rules), lateness_ms, concurrency, recount_every
        counting, single = counting_rules(settings), single_event_rules(settings)
        if unknown := [r for r in self.rules if r not in counting and r not in single and r != "key_object_updates"]:
            raise ValueError(f"unknown rules: {unknown}")
        self.counting = {r: counting[r] for r in self.rules if r in counting}
        self.single = {r: single[r] for r in self.rules if r in single}

    def _path(self, *parts) -> str:
        return os.path.join(self.root, *parts)

    def _table(self, rule: str) -> str:
        return self._path("tables", self.settings.tables[rule])

    def _landed(self) -> DataFrame:
        """All landed messages, parsed; the schema is stated, as a batch of nothing but copies leaves no file."""
        feed = self.spark.createDataFrame([], FEED_SCHEMA).withColumn("arrival_day", F.lit(0))
        parsed = parse_for_rules(feed)
        return (self.spark.read.schema(parsed.withColumns({"is_late": F.lit(False), "batch": F.lit(0)}).schema)
                .parquet(self._path("messages")))

    def _together(self, jobs) -> None:
        """Run functions that start Spark jobs, several at a time."""
        with ThreadPoolExecutor(max_workers=self.concurrency) as pool:
            for job in [pool.submit(job) for job in jobs]:
                job.result()

    def _newest(self, batch_id: int) -> int | None:
        """The largest event time of accepted messages in earlier batches, kept as one row per batch."""
        path = self._path("newest", f"batch={batch_id - 1}")
        if exists(self.spark, path):
            return self.spark.read.schema("newest long").parquet(path).first()[0]
        if not exists(self.spark, self._path("messages")):
            return None
        return self._landed().where((F.col("batch") < batch_id) & F.col("reject_reason").isNull()).agg(F.max("ts_ms")).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch, append the verdicts that need no other messages, and recount the days it touches."""
        messages = self._path("messages")
        parsed = parse_for_rules(new_messages(batch, batch_id, messages))
        newest = None if self.lateness_ms is None else self._newest(batch_id)
        late = F.lit(False) if newest is None else F.coalesce(F.col("ts_ms") < newest - self.lateness_ms, F.lit(False))
        land(parsed.withColumn("is_late", late), batch_id, messages)

        landed = self._landed().where(F.col("batch") == batch_id)
        if self.lateness_ms is not None:
            now = landed.where("reject_reason IS NULL").agg(F.greatest(F.max("ts_ms"), F.lit(newest).cast("long")).alias("newest"))
            now.write.mode("overwrite").parquet(self._path("newest", f"batch={batch_id}"))
        events = N.typed_events(landed, self.settings.tz)
        staff, watchlist = self.dimensions()
        part = f"batch={batch_id}"
        writes = {f"{self._table(rule)}/{part}": build(events, staff, watchlist) for rule, build in self.single.items()}
        writes[self._path("tables", "quarantine", part)] = landed.where("reject_reason IS NOT NULL").select(
            "msg_id", "reject_reason", F.col("origin_content").alias("value"))
        self._together([partial(df.write.mode("overwrite").options(**PACKED).parquet, path) for path, df in writes.items()])
        if (batch_id + 1) % self.recount_every == 0:
            self.settle()

    def settle(self) -> None:
        """Bring the tables of the counting rules up to date with all landed messages.

        Only days from the oldest message on that has landed since the last time are counted again. If that fails
        halfway, the next call does it again.
        """
        if not exists(self.spark, self._path("messages")) or len(self.single) == len(self.rules):
            return
        marker = self._path("settled")
        settled = self.spark.read.schema("batch int").parquet(marker).agg(F.max("batch")).first()[0] if exists(self.spark, marker) else None
        new = self._landed().where(F.col("batch") > (-1 if settled is None else settled))
        batch, oldest = new.agg(F.max("batch"), F.min(F.when(F.expr("reject_reason IS NULL AND NOT is_late"), F.col("ts_ms")))).first()
        if batch is None:
            return
        if oldest is not None:
            first_day = oldest // S.DAY_MS
            start = first_day * S.DAY_MS - CONTEXT_MS
            # An accepted message never arrives more than the clock skew before its event.
            arrived = (start - self.settings.max_clock_skew_ms) // S.DAY_MS
            rows = self._landed().where((F.col("arrival_day") >= arrived) & (F.col("ts_ms") >= start) & ~F.col("is_late"))
            events = N.typed_events(rows, self.settings.tz)
            work = [partial(recount, spec, events, first_day, self._table(rule), self._path("standing", rule))
                    for rule, spec in self.counting.items()]
            if "key_object_updates" in self.rules:
                work.append(partial(recount_key_object_updates, events, self.dimensions()[1], first_day,
                                    self._table("key_object_updates"), self.settings.tz))
            self._together(work)
        self.spark.createDataFrame([(batch,)], "batch int").coalesce(1).write.mode("overwrite").parquet(marker)

    def start(self, stream: DataFrame, trigger: dict | None = None):
        """Start the streaming query; ``trigger`` defaults to one-minute micro-batches."""
        return (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self._path("checkpoint"))
                .trigger(**(trigger or {"processingTime": "1 minute"})).start())

    def table(self, rule: str) -> DataFrame:
        """The verdicts of ``rule`` so far. The schema is stated, as days without verdicts leave no file."""
        if rule in self.single:
            return self.spark.read.parquet(self._table(rule)).drop("batch")
        if not exists(self.spark, self._table(rule)):
            return self.spark.createDataFrame([], self._schema(rule))
        return self.spark.read.schema(self._schema(rule)).parquet(self._table(rule)).drop("day")

    def _schema(self, rule: str):
        if rule == "key_object_updates":
            return "userId string, timestamp string, Do string, count long"
        spec, events = self.counting[rule], N.typed_events(N.parse_messages(self.spark.createDataFrame([], FEED_SCHEMA)))
        return spec.assemble(spec.project(events), self.spark.createDataFrame([], "msg_id long, _count long, _incident string")).schema

    def outputs(self) -> dict[str, DataFrame]:
        return {rule: self.table(rule) for rule in self.rules}
