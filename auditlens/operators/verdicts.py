"""Verdict row layouts shared by the audit rules.

Rules label rather than filter: every in-scope event is written with
``isViolations`` 0 or 1 and an ``abnormal_tag``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SOURCE = ("interface_no", "infotype", "user_type", "hostname", "client", "ip", "timestamp",
           "original_logid", "original_cmd", "type", "abnormal", "opra_type")


def _object_columns() -> list[Column]:
    return [F.col("data_class_num").alias("data_class"), F.col("event_table_name").alias("table_name"),
            F.col("event_database_name").alias("database_name"), F.col("event_field_name").alias("field_name"),
            F.col("origin_content")]


def login_columns(user: str = "user_id") -> list[Column]:
    return ([F.col("msg_id"), F.col(user).alias("user_id"), F.col("result")]
            + [F.col(c) for c in _SOURCE] + _object_columns())


def auth_columns(user: str = "user_id") -> list[Column]:
    return ([F.col("msg_id"), F.col(user).alias("user_id")] + [F.col(c) for c in _SOURCE]
            + [F.col(c) for c in ("target_roleids", "target_userid", "original", "now")]
            + _object_columns())


def access_columns(user: str = "user_id") -> list[Column]:
    return ([F.col("msg_id"), F.col(user).alias("user_id")] + [F.col(c) for c in _SOURCE]
            + [F.col("use_time"), F.col("affect_num").alias("affect")] + _object_columns())


def verdict(flag: Column, tag: Column | None = None) -> list[Column]:
    """isViolations (0/1), abnormal_tag (the event tag when flagged unless given) and send_to."""
    flag_int = F.when(flag, F.lit(1)).otherwise(F.lit(0))
    if tag is None:
        tag = F.when(flag, F.col("event_tag")).otherwise(F.lit(""))
    return [flag_int.alias("isViolations"), tag.alias("abnormal_tag"), F.col("send_to")]


def flag_only(flag: Column) -> list[Column]:
    return [F.when(flag, F.lit(1)).otherwise(F.lit(0)).alias("isViolations")]
