"""Addresses from which many accounts log in within a short time, a sign of a stolen password list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions.columns import utc_day


def address_logins(events: DataFrame) -> DataFrame:
    """(ip, user_id, ts_ms, succeeded) of accepted logins with an address and a user; copies count once."""
    return (events.where("is_login_family AND ip != '' AND user_id != ''")
            .groupBy("ip", "user_id", "ts_ms").agg(F.max(F.col("result") == "success").alias("succeeded")))


def shared_addresses(logins: DataFrame, threshold: int = 8, window_ms: int = S.HOUR_MS) -> DataFrame:
    """(ip, day, accounts, peak_time, succeeded) for days on which more than ``threshold`` accounts met at an address.

    An account is present from a login until one window after it; present accounts are so counted by adding one when an
    account comes and taking one off when it goes. A busy address is cut into spans of time, each of which begins with
    the number of accounts that earlier spans left, so no task holds all its logins.
    """
    # Within a span of one window, an account's logins follow so closely that it stays present.
    spans = logins.withColumn("span", F.floor(F.col("ts_ms") / window_ms))
    ends = spans.groupBy("ip", "user_id", "span").agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"))
    account = Window.partitionBy("ip", "user_id").orderBy("span")
    stays = ends.select("ip", "first", "last", F.lag("last").over(account).alias("before"), F.lead("first").over(account).alias("after"))
    comes = stays.where(F.col("before").isNull() | (F.col("before") + window_ms <= F.col("first"))).select("ip", F.col("first").alias("ts_ms"), F.lit(1).alias("change"))
    goes = stays.where(F.col("after").isNull() | (F.col("last") + window_ms <= F.col("after"))).select(
        "ip", (F.col("last") + window_ms).alias("ts_ms"), F.lit(-1).alias("change"))
    moments = logins.select("ip", "ts_ms", F.lit(0).alias("change")).unionByName(comes).unionByName(goes)
    moments = (moments.groupBy("ip", "ts_ms").agg(F.sum("change").alias("change"), F.max(F.col("change") >= 0).alias("is_login"))
               .withColumn("span", F.floor(F.col("ts_ms") / window_ms)))
    earlier = Window.partitionBy("ip").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    left = moments.groupBy("ip", "span").agg(F.sum("change").alias("change")).select("ip", "span", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("left"))
    so_far = F.sum("change").over(Window.partitionBy("ip", "span").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, 0))
    present = moments.withColumn("so_far", so_far).join(left, ["ip", "span"]).where("is_login").withColumn("accounts", F.col("left") + F.col("so_far"))
    peaks = (present.where(F.col("accounts") > threshold).groupBy("ip", utc_day(F.col("ts_ms")).alias("day"))
             .agg(F.max(F.struct("accounts", (-F.col("ts_ms")).alias("sooner"))).alias("peak"))
             .select("ip", "day", "peak.accounts", (-F.col("peak.sooner")).alias("peak_ms")))

    near = peaks.select("*", F.explode(F.array(F.floor(F.col("peak_ms") / window_ms), F.floor(F.col("peak_ms") / window_ms) - 1)).alias("span"))
    inside = near.join(spans.where("succeeded"), ["ip", "span"]).where((F.col("ts_ms") <= F.col("peak_ms")) & (F.col("ts_ms") > F.col("peak_ms") - window_ms))
    entered = inside.groupBy("ip", "day").agg(F.countDistinct("user_id").alias("succeeded"))
    return peaks.join(entered, ["ip", "day"], "left").select(
        "ip", "day", "accounts", F.timestamp_millis("peak_ms").alias("peak_time"), F.coalesce("succeeded", F.lit(0)).alias("succeeded"))
