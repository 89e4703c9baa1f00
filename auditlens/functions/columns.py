"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_actor(raw: Column) -> tuple[Column, Column]:
    """Split a raw user id into (user, recipient) at the first ':' or else the first ','."""
    colon = F.instr(raw, ":")
    comma = F.instr(raw, ",")
    pos = F.when(colon > 0, colon).otherwise(comma)
    user = F.when(pos > 0, raw.substr(F.lit(1), pos - 1)).otherwise(raw)
    send_to = F.when(pos > 0, raw.substr(pos + 1, F.length(raw))).otherwise(F.lit(""))
    return user, send_to


# Last millisecond of year 9999: later instants are not valid calendar times for
# most clients, and such epochs are rejected as bad_time anyway.
MAX_TS_MS = 253_402_300_799_999
# 400 years, after which dates fall on the same days of the week again.
CYCLE_MS = 146_097 * 86_400_000


def local_time_sql(ts_ms: str, tz: str) -> str:
    """SQL form of ``local_time`` for a column named ``ts_ms``."""
    wall = (f"CASE WHEN {ts_ms} <= {MAX_TS_MS} THEN "
            f"timestampadd(MILLISECOND, {ts_ms}, TIMESTAMP_NTZ'1970-01-01 00:00:00') END")
    if tz.upper() == "UTC":
        return wall
    return f"convert_timezone('UTC', '{tz}', {wall})"


def local_time(ts_ms: Column, tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) in zone ``tz`` of an epoch-millisecond instant.

    Built from the epoch directly, so hours, dates and renderings do not depend on
    the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.when(ts_ms <= F.lit(MAX_TS_MS), F.timestamp_add("MILLISECOND", ts_ms, epoch))
    if tz.upper() == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.to_date(local_time(ts_ms, "UTC"))


def integer_or_zero(text: Column, dtype: str) -> Column:
    """'' -> 0, integer text -> its value."""
    return F.when(text == "", F.lit(0).cast(dtype)).otherwise(text.try_cast(dtype))


def long_sum(number: Column) -> Column:
    """Sum of 64-bit integers; a sum beyond their range counts as the largest or smallest of them."""
    total, most = F.sum(number.cast("decimal(38,0)")), F.lit(2**63 - 1)
    return F.when(total.isNotNull(), F.greatest(-most, F.least(most, total)).cast("long"))  # null for no numbers, like sum
