"""Per-account event counters and incident tags, split so that one busy account
does not land in one task.

Each account's rows are ordered by ``(ts, seq)``. The counters are

* ``trailing``: for a hit, the account's hits at or before it with ``ts`` in
  ``(t - window, t]``; 0 for other rows.
* ``streak``: the trailing count, further limited to the hits after the account's
  latest earlier non-hit.
* ``period``: for a hit, the account's hits at or before it within the same period
  (a column such as the local calendar day).

Rows are partitioned by ``(key, bucket)`` where the bucket is a fixed span of event
time. Trailing windows need only the tail of the previous bucket, so those rows are
copied into the next bucket as read-only context (at most ``window / bucket`` of the
data). Period counts add, per bucket, the hits of the earlier buckets of the same
period: a small per-bucket summary is scanned per account and joined back. Incident
tags carry state across the whole history of an account in the same way. Every
step is a DataFrame window, aggregate or join, so the work spreads over
``accounts x buckets`` tasks and each task holds one bucket of one account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.settings import HOUR_MS, MINUTE_MS

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def _round_to_minutes(ms: int) -> int:
    return max(MINUTE_MS, -(-int(ms) // MINUTE_MS) * MINUTE_MS)


def _q(name: str) -> str:
    return f"`{name}`"


def _over(partition, order=None, frame=None) -> str:
    spec = "PARTITION BY " + ", ".join(_q(c) for c in partition)
    if order:
        spec += " ORDER BY " + ", ".join(order)
    if frame:
        spec += " " + frame
    return f"OVER ({spec})"


RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def trailing_counts(rows: DataFrame, *, key: str, ts: str, seq: str, hit: str, window_ms: int,
                    streak: bool = False, bucket_ms: int = HOUR_MS, out: str = "count",
                    unique: bool = False) -> DataFrame:
    """Add ``out`` (trailing or streak count) and the bucket column ``_bucket``.

    ``rows`` may hold exact copies of a row, which count once, unless ``unique`` says
    the caller has removed them already.
    """
    span = _round_to_minutes(max(bucket_ms, window_ms))
    cols = [_q(c) for c in rows.columns]
    w = int(window_ms)
    bucket = f"CAST(floor({_q(ts)} / {span}) AS BIGINT)"
    # Rows within one window of the next bucket's start are also sent there as context.
    spread = rows.selectExpr(
        *cols, f"explode(CASE WHEN {_q(ts)} > ({bucket} + 1) * {span} - {w} "
               f"THEN array({bucket}, {bucket} + 1) ELSE array({bucket}) END) AS _bucket")
    spread = spread.selectExpr("*", f"_bucket <> {bucket} AS _context")
    spread = spread.repartition(key, "_bucket")
    spread = spread if unique else spread.distinct()
    part = [key, "_bucket"]
    order = [_q(ts), _q(seq)]
    h = _q(hit)
    counted = spread.selectExpr("*", f"sum({h}) {_over(part, order, RUNNING)} AS _cum")
    if streak:
        counted = counted.selectExpr("*", f"max(CASE WHEN {h} = 0 THEN _cum END) {_over(part, order, RUNNING)} "
                                          "AS _cum_at_reset")
    expired = f"coalesce(sum({h}) {_over(part, [_q(ts)], f'RANGE BETWEEN UNBOUNDED PRECEDING AND {w} PRECEDING')}, 0)"
    counted = counted.selectExpr("*", f"{expired} AS _expired")
    value = "(_cum - _expired)"
    if streak:
        value = f"least({value}, _cum - coalesce(_cum_at_reset, 0))"
    return counted.where("NOT _context").selectExpr(*cols, "_bucket",
                                                   f"CAST(CAST({h} AS BIGINT) * {value} AS BIGINT) AS {_q(out)}")


def period_counts(rows: DataFrame, *, key: str, period: str, ts: str, seq: str, hit: str,
                  bucket_ms: int = HOUR_MS, out: str = "count", unique: bool = False) -> DataFrame:
    """Add ``out`` (running hit count within ``period``) and the bucket column ``_bucket``."""
    span = _round_to_minutes(bucket_ms)
    cols = [_q(c) for c in rows.columns]
    spread = rows.selectExpr(*cols, f"CAST(floor({_q(ts)} / {span}) AS BIGINT) AS _bucket")
    spread = spread.repartition(key, period, "_bucket")
    spread = spread if unique else spread.distinct()
    part = [key, period, "_bucket"]
    h = _q(hit)
    local = spread.selectExpr("*", f"sum({h}) {_over(part, [_q(ts), _q(seq)], RUNNING)} AS _local")
    earlier = (spread.groupBy(*part).agg(F.sum(F.col(hit)).alias("_n"))
               .selectExpr(*[_q(c) for c in part], "coalesce(sum(_n) " + _over(
                   [key, period], ["_bucket"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING") + ", 0) AS _offset"))
    joined = local.join(earlier, part, "inner")
    return joined.selectExpr(*cols, "_bucket", f"CAST(CAST({h} AS BIGINT) * (_local + _offset) AS BIGINT) AS {_q(out)}")


def incident_tags(counted: DataFrame, *, key: str, parts, ts: str, seq: str, hit: str, count: str,
                  tag: str, policy: str, threshold: int | None = None, out: str = "incident_tag",
                  initial: str | None = None, raw_out: str | None = None) -> DataFrame:
    """Add ``out``: the account's incident tag on hit rows, '' on other rows.

    The tag starts as the event tag of the account's first row. At the account's first
    row of each new minute it becomes the event tag of the previous row when
    ``policy`` holds for the previous row's minute:

    * ``threshold``: the last hit of that minute has ``count >= threshold``;
    * ``streak``: that minute has no hit, or it is two or more minutes back.

    ``parts`` are bucket columns (already on ``counted``) that split an account's
    rows into consecutive, minute-aligned spans of time. ``initial`` names a column
    whose value on an account's first row, when not null, is the tag carried in from
    earlier history (continuing a stream); ``raw_out`` also returns the tag of every
    row, hit or not.
    """
    if policy not in ("threshold", "streak"):
        raise ValueError(f"unknown policy {policy!r}")
    parts = list(parts)
    cols = [_q(c) for c in counted.columns]
    grp = [key] + parts
    order = [_q(ts), _q(seq)]
    h = f"({_q(hit)} = 1)"
    minute = f"CAST(floor({_q(ts)} / {MINUTE_MS}) AS BIGINT)"
    step1 = counted.selectExpr(
        "*", f"{minute} AS _m",
        f"last(CASE WHEN {h} THEN {_q(count)} END, true) {_over(grp, order, RUNNING)} AS _lh_c",
        f"last(CASE WHEN {h} THEN {minute} END, true) {_over(grp, order, RUNNING)} AS _lh_m")
    lag = lambda c: f"lag({c}) {_over(grp, order)}"
    step2 = step1.selectExpr("*", f"{lag('_m')} AS _pm", f"{lag('_lh_c')} AS _plh_c", f"{lag('_lh_m')} AS _plh_m",
                             f"{lag(_q(tag))} AS _pe")

    def holds(prev_m, prev_lh_m, prev_lh_c, cur_m):
        prev_had_hit = f"coalesce({prev_lh_m} = {prev_m}, false)"
        if policy == "threshold":
            return f"({prev_had_hit} AND coalesce({prev_lh_c} >= {int(threshold)}, false))"
        return f"(NOT {prev_had_hit} OR {cur_m} - {prev_m} >= 2)"

    internal = f"_pm IS NOT NULL AND _m <> _pm AND {holds('_pm', '_plh_m', '_plh_c', '_m')}"
    step3 = step2.selectExpr("*", f"CASE WHEN {internal} THEN _pe END AS _sw")

    order_key = f"struct({_q(ts)}, {_q(seq)})"
    init = _q(initial) if initial else "CAST(NULL AS STRING)"
    summary = step3.groupBy(*grp).agg(
        F.expr(f"min_by({_q(tag)}, {order_key})").alias("_first_e"),
        F.expr(f"min_by(_m, {order_key})").alias("_first_m"),
        F.expr(f"max_by({_q(tag)}, {order_key})").alias("_last_e"),
        F.expr(f"max_by(_m, {order_key})").alias("_last_m"),
        F.expr(f"max_by(_lh_c, {order_key})").alias("_last_lh_c"),
        F.expr(f"max_by(_lh_m, {order_key})").alias("_last_lh_m"),
        F.expr(f"max_by(_sw, CASE WHEN _sw IS NOT NULL THEN {order_key} END)").alias("_last_sw"),
        F.expr(f"min_by({init}, {order_key})").alias("_first_init"),
    )
    by_bucket = [_q(c) for c in parts]
    blag = lambda c: f"lag({c}) {_over([key], by_bucket)}"
    s2 = summary.selectExpr(
        *[_q(c) for c in grp], "_first_e", "_first_m", "_last_sw",
        f"{blag('_last_e')} AS _prev_e", f"{blag('_last_m')} AS _prev_m",
        f"{blag('_last_lh_c')} AS _prev_lh_c", f"{blag('_last_lh_m')} AS _prev_lh_m",
        f"first(coalesce(_first_init, _first_e)) "
        f"{_over([key], by_bucket, 'ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')} AS _key_first_e")
    first_switch = (f"CASE WHEN _prev_e IS NOT NULL AND {holds('_prev_m', '_prev_lh_m', '_prev_lh_c', '_first_m')} "
                    "THEN _prev_e END")
    s3 = s2.selectExpr(*[_q(c) for c in grp], "_last_sw", "_key_first_e", f"{first_switch} AS _first_sw")
    s4 = s3.selectExpr(
        *[_q(c) for c in grp], "_first_sw",
        "coalesce(last(coalesce(_last_sw, _first_sw), true) "
        f"{_over([key], by_bucket, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}, _key_first_e) AS _incoming")
    joined = step3.join(s4, grp, "inner")
    row_switch = "CASE WHEN _pm IS NULL THEN _first_sw ELSE _sw END"
    tagged = joined.selectExpr(*cols, f"coalesce(last({row_switch}, true) {_over(grp, order, RUNNING)}, _incoming) "
                                      "AS _tag")
    extra = [f"_tag AS {_q(raw_out)}"] if raw_out else []
    return tagged.selectExpr(*cols, f"CASE WHEN {h} THEN _tag ELSE '' END AS {_q(out)}", *extra)
