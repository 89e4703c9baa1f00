"""One history of all audit events, merged from the live feed and the archive by the text of the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens import settings as S
from auditlens.functions.columns import local_time
from auditlens.operators.normalize import parse_messages, typed_events

HISTORY_COLUMNS = ("origin_content", "month", "event_time", "user_id", "is_login", "is_auth", "is_access", "in_feed", "in_archive")


def distinct_messages(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """(digest, value, feed_time, archive_time): each text once, with the last time it reached either store.

    Texts are combined before the shuffle, so one that is repeated very often burdens no single task.
    """
    unset = F.lit(None).cast("timestamp")
    both = feed.select("value", F.col("arrival_time").alias("feed_time"), unset.alias("archive_time")).unionByName(
        archive.select("value", unset.alias("feed_time"), F.col("cell_time").alias("archive_time")))
    return (both.where("value IS NOT NULL").groupBy(F.unhex(F.sha2("value", 256)).alias("digest"))
            .agg(F.first("value").alias("value"), F.max("feed_time").alias("feed_time"), F.max("archive_time").alias("archive_time")))


def event_history(feed: DataFrame, archive: DataFrame, max_clock_skew_ms: int = S.DAY_MS) -> DataFrame:
    """One row for each accepted message text, with all parsed fields and the stores that hold it.

    Each text is parsed once. A store counts if the event isn't too far ahead of the time at which the store got it.
    """
    messages = distinct_messages(feed, archive).withColumn("arrival_time", F.greatest("feed_time", "archive_time"))
    events = typed_events(parse_messages(messages, keep=("digest", "arrival_time", "feed_time", "archive_time"), max_clock_skew_ms=max_clock_skew_ms))
    skew = F.expr(f"INTERVAL {int(max_clock_skew_ms)} MILLISECONDS")
    held = {f"in_{store}": F.coalesce(F.col("event_time") <= F.col(f"{store}_time") + skew, F.lit(False)) for store in ("feed", "archive")}
    families = {f"is_{family}": F.col(f"is_{family}_family") for family in ("login", "auth", "access")}
    month = F.date_format(local_time(F.col("ts_ms"), "UTC"), "yyyyMM")
    return (events.withColumns({**held, **families, "month": month})
            .drop("arrival_time", "feed_time", "archive_time", "is_login_family", "is_auth_family", "is_access_family"))


def merge_history(new: DataFrame, known: DataFrame) -> DataFrame:
    """All events of both histories, each once: the newer parse, and every store that has ever held it."""
    seen = known.select("digest", F.col("in_feed").alias("_feed"), F.col("in_archive").alias("_archive"))
    updated = (new.join(seen, "digest", "left")
               .withColumns({"in_feed": F.col("in_feed") | F.coalesce("_feed", F.lit(False)),
                             "in_archive": F.col("in_archive") | F.coalesce("_archive", F.lit(False))}).drop("_feed", "_archive"))
    return updated.unionByName(known.join(new.select("digest"), "digest", "left_anti"))
