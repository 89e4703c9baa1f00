"""Thresholds: what other values would have flagged, and rules with another value."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.columns import utc_day
from auditlens.operators import access_rules as D
from auditlens.operators.counting import CountingRule
from auditlens.operators.normalize import one_per_message


def alerts_by_threshold(events: DataFrame, rules: dict[str, CountingRule], large_read_threshold: int = 100_000,
                        factors=(0.5, 1, 2, 4)) -> DataFrame:
    """(rule, threshold, alerts, users) for each rule and each factor of its threshold.

    Every rule runs once, however many factors there are: each user's alerts are counted for all thresholds at once,
    and a user has an alert exactly if the user's largest measure has one. Large reads are flagged from the threshold
    on, the others above it.
    """
    measured = {name: rule.counts(one_per_message(rule.narrow(rule.marked(rule.scope(events))))).select("user_id", F.col("_count").alias("measure"))
                for name, rule in rules.items()}
    limits = {name: [int(rule.threshold * factor) for factor in factors] for name, rule in rules.items()}
    reads = one_per_message(D.sensitive(events).where("opra_type = 'select'").select("msg_id", "user_id", "affect_num"))
    measured["large_read"] = reads.select("user_id", F.col("affect_num").alias("measure"))
    limits["large_read"] = [int(large_read_threshold * factor) for factor in factors]

    def totals(name: str, rows: DataFrame) -> DataFrame:
        flagged = (lambda value, limit: value >= limit) if name == "large_read" else (lambda value, limit: value > limit)
        users = rows.groupBy("user_id").agg(F.max("measure").alias("most"), *[
            F.count_if(flagged(F.col("measure"), limit)).alias(f"alerts_{k}") for k, limit in enumerate(limits[name])])
        one = users.agg(*[F.struct(
            F.lit(limit).cast("long").alias("threshold"), F.coalesce(F.sum(f"alerts_{k}"), F.lit(0)).alias("alerts"),
            F.count_if(flagged(F.col("most"), limit) & (F.col("user_id") != "")).alias("users")).alias(f"at_{k}")
            for k, limit in enumerate(limits[name])])
        return one.select(F.lit(name).alias("rule"), F.inline(F.array(*one.columns)))

    return reduce(DataFrame.unionByName, [totals(name, rows) for name, rows in measured.items()])


def verdicts_at(rule: str, threshold: int | None, events: DataFrame, rules: dict[str, CountingRule]) -> DataFrame:
    """(msg_id, day, measure, isViolations, abnormal_tag) by one rule, with its own threshold or another one.

    The threshold decides about flags and incident tags; earlier events count towards them as ever.
    """
    if rule == "large_read":
        rows, measure = D.large_read(events, *([] if threshold is None else [threshold])), "affect"
    else:
        spec = rules[rule] if threshold is None else replace(rules[rule], threshold=threshold)
        rows, measure = spec.verdicts(events), spec.count_name
    return rows.select("msg_id", utc_day(F.col("timestamp").cast("long")).alias("day"), F.col(measure).alias("measure"), "isViolations", "abnormal_tag")
