"""Authorization (permission change) rules. Input: accepted events, copies allowed.
``unique`` says that there are none.

Scope: authorization-family events whose raw user id is not ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.operators import verdicts as V
from auditlens.operators.login_rules import off_hours
from auditlens.operators.normalize import one_per_message


def auth_scope(events: DataFrame) -> DataFrame:
    return events.where(F.col("is_auth_family") & F.col("has_user"))


def off_hours_authorization(events: DataFrame, unique: bool = False) -> DataFrame:
    """Flag permission changes outside 09:00-17:59 local time."""
    flag = off_hours(F.col("local_hour"))
    return one_per_message(auth_scope(events).select(*V.auth_columns(), *V.verdict(flag)), unique=unique)


def unchanged_permission(events: DataFrame, unique: bool = False) -> DataFrame:
    """Flag changes whose permission before equals the permission after (and is not '')."""
    flag = (F.col("original") == F.col("now")) & (F.col("original") != "")
    return one_per_message(auth_scope(events).select(*V.auth_columns(), *V.verdict(flag)), unique=unique)


def _watchlist_rule(events: DataFrame, watchlist: DataFrame, user_type: int, unique: bool = False) -> DataFrame:
    types = (watchlist.where(F.col("username").isNotNull())
             .select(F.col("username"), F.col("user_type").alias("_watch_type")).distinct())
    # Copies go before the join: nothing after it needs a user's rows together, so a busy account can be split.
    changes = one_per_message(auth_scope(events).select(*V.auth_columns(user="raw_user_id")), unique=unique)
    joined = changes.join(types, F.col("user_id") == F.col("username"), "inner")
    flag = F.coalesce(F.col("_watch_type") == user_type, F.lit(False)) & (F.col("abnormal") != "")
    return joined.select(*changes.columns, *V.flag_only(flag))


def key_object_authorization(events: DataFrame, watchlist: DataFrame, unique: bool = False) -> DataFrame:
    """Flag abnormal changes by watchlist key objects (type 3), matched on the raw user id."""
    return _watchlist_rule(events, watchlist, 3, unique)


def system_account_change(events: DataFrame, watchlist: DataFrame, unique: bool = False) -> DataFrame:
    """Flag abnormal changes by watched database or OS accounts (type 2), matched on the raw user id."""
    return _watchlist_rule(events, watchlist, 2, unique)


def unknown_account(events: DataFrame, staff: DataFrame, unique: bool = False) -> DataFrame:
    """Flag changes by raw user ids that the staff directory does not list. Every event is kept once."""
    known = staff.select(F.col("username").alias("_known")).distinct()
    joined = auth_scope(events).join(known, F.col("raw_user_id") == F.col("_known"), "left")
    rows = joined.select(*V.auth_columns(user="raw_user_id"), *V.flag_only(F.col("_known").isNull()))
    return one_per_message(rows, unique=unique)
