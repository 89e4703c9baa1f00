"""Counting rules: a per-account counter, a threshold and an incident tag.

A ``CountingRule`` describes one rule (scope, what counts as a hit, the counter and
the tag policy). ``verdicts`` runs it over a batch of events; streams
reuse the same pieces over the days that a micro-batch touches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.operators import counters as K
from auditlens.operators.normalize import one_per_message
from auditlens.sources.sinks import append_run, run_folder


@dataclass(frozen=True)
class CountingRule:
    name: str
    scope: Callable[[DataFrame], DataFrame]    # in-scope accepted events
    wide: Callable[[], list]                   # output columns before the count
    hit: Callable[[], Column]                  # 1 for rows that count
    count_name: str
    threshold: int
    kind: str                                  # 'trailing', 'streak' or 'period'
    window_ms: int = 0
    period: Callable[[], Column] | None = None  # period of a row, for 'period'
    policy: str | None = "threshold"           # tag policy; None: event tag when flagged
    bucket_ms: int = S.HOUR_MS

    # ------------------------------------------------------------ pieces

    def marked(self, scope: DataFrame) -> DataFrame:
        """In-scope rows with the hit flag (``_hit``) and, for period counts, ``_period``."""
        extra = [self.period().alias("_period")] if self.kind == "period" else []
        return scope.select("*", self.hit().cast("int").alias("_hit"), *extra)

    @property
    def narrow_columns(self) -> list[str]:
        return ["user_id", "ts_ms", "msg_id", "_hit", "event_tag"] + (["_period"] if self.kind == "period" else [])

    def narrow(self, marked: DataFrame) -> DataFrame:
        return marked.select(*self.narrow_columns)

    @property
    def parts(self) -> list[str]:
        return ["_period", "_bucket"] if self.kind == "period" else ["_bucket"]

    def counts(self, narrow: DataFrame) -> DataFrame:
        # Callers pass one row per message (batch: de-duplicated; stream: landed rows,
        # each landed once), so the counters skip their own de-duplication.
        common = dict(key="user_id", ts="ts_ms", seq="msg_id", hit="_hit", bucket_ms=self.bucket_ms, out="_count",
                      unique=True)
        if self.kind == "period":
            return K.period_counts(narrow, period="_period", **common)
        return K.trailing_counts(narrow, window_ms=self.window_ms, streak=self.kind == "streak", **common)

    def tags(self, counted: DataFrame, count: str = "_count", initial: str | None = None,
             raw_out: str | None = None) -> DataFrame:
        if self.policy is None:
            flagged = F.col(count) > self.threshold
            extra = [F.col("event_tag").alias(raw_out)] if raw_out else []
            return counted.select("*", F.when(flagged, F.col("event_tag")).otherwise(F.lit("")).alias("_incident"),
                                  *extra)
        return K.incident_tags(counted, key="user_id", parts=self.parts, ts="ts_ms", seq="msg_id", hit="_hit",
                               count=count, tag="event_tag", policy=self.policy, threshold=self.threshold,
                               out="_incident", initial=initial, raw_out=raw_out)

    _EXTRA = ("send_to", "ts_ms", "event_tag", "_hit", "_period")

    def assemble(self, rows: DataFrame, results: DataFrame) -> DataFrame:
        """The projected rows (one per message) with the (msg_id, _count, _incident) of those that count.

        Only rows that count are joined; the others have no count and no tag.
        """
        order = [c for c in rows.columns if c not in self._EXTRA] + [
            F.col("_count").alias(self.count_name),
            F.when(F.col("_count") > self.threshold, 1).otherwise(0).alias("isViolations"),
            F.col("_incident").alias("abnormal_tag"),
            "send_to",
        ]
        others = rows.where("_hit = 0").withColumns({"_count": F.lit(0).cast("long"), "_incident": F.lit("")})
        return rows.where("_hit = 1").join(results, "msg_id", "inner").select(*order).union(others.select(*order))

    def project(self, events: DataFrame) -> DataFrame:
        """In-scope rows as output columns plus the counting columns (copies kept)."""
        rows = self.marked(self.scope(events))
        return rows.select(*self.wide(), *[c for c in self._EXTRA if c in rows.columns])

    # ------------------------------------------------------------ batch

    def prepare(self, events: DataFrame) -> DataFrame:
        """One row per in-scope message with its output and counting columns.

        The rows are written once to the work folder: the counters read a few of their
        columns and the final join all of them, and neither parses the messages again.
        """
        rows = one_per_message(self.project(events))
        return append_run(rows, run_folder(rows.sparkSession, self.name))

    def flags(self, events: DataFrame) -> DataFrame:
        """Verdict flags only (msg_id, user_id, send_to, timestamp, isViolations), without tags.

        For summaries: the count alone decides the flag, so the incident tags and the
        join back to the full rows are skipped.
        """
        marked = self.marked(self.scope(events))
        rows = one_per_message(marked.select(*self.narrow_columns, "send_to", "timestamp"))
        counted = self.counts(rows)
        return counted.select("msg_id", "user_id", "send_to", "timestamp",
                              F.when(F.col("_count") > self.threshold, 1).otherwise(0).alias("isViolations"))

    def verdicts(self, events: DataFrame) -> DataFrame:
        rows = self.prepare(events)
        tagged = self.tags(self.counts(self.narrow(rows)))
        return self.assemble(rows, tagged.where("_hit = 1").select("msg_id", "_count", "_incident"))
