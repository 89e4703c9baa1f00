"""Monthly audit extracts from the raw archive.

Input: archive cells of one month (``sources.tables.scan_archive``), parsed with
``normalize.parse_messages`` keeping the cell coordinates. Archive cells have no
arrival time, so only the 13-digit time test applies to them. Every cell is one
row: rewritten cells are extracted too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import columns as C
from auditlens.operators.normalize import parse_messages

CELL = ("row_key", "qualifier", "cell_time")


def parse_cells(cells: DataFrame) -> DataFrame:
    """Parsed, not yet validated archive cells, keeping the cell coordinates."""
    return parse_messages(cells, keep=CELL)


def access_extract(parsed_cells: DataFrame, tz: str = "UTC") -> DataFrame:
    """Sensitive data-access logs as a flat table (platform, account, command, time, output, ...)."""
    ok = parsed_cells.where(F.col("reject_reason").isNull() & F.col("is_access_family")
                            & (F.lower(F.col("infotype")) == "sensitivelog"))
    return ok.select(
        *CELL,
        F.col("interface_no").alias("platform"), F.col("original_logid").alias("original_log_id"),
        F.col("raw_user_id").alias("account"), F.col("user_type").alias("account_type"),
        F.col("opra_type").alias("cmd"),
        F.date_format(C.local_time(F.col("ts_ms"), tz), "yyyy-MM-dd HH:mm:ss").alias("start_time"),
        C.integer_or_zero(F.col("affect"), "bigint").alias("output"),
        F.col("hostname").alias("device"), F.col("client"))


def authorization_extract(parsed_cells: DataFrame, tz: str = "UTC") -> DataFrame:
    """Authorization logs ('authlog', not 'hueauthlog') as a flat table."""
    ok = parsed_cells.where(F.col("reject_reason").isNull() & (F.lower(F.col("infotype")) == "authlog"))
    return ok.select(
        *CELL,
        F.col("infotype").alias("Infotype"), F.col("interface_no").alias("Interface"),
        F.col("raw_user_id").alias("userId"), F.col("user_type").alias("userType"),
        "hostname", "client", "ip",
        F.date_format(C.local_time(F.col("ts_ms"), tz), "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.col("original_logid").alias("originalLogId"), F.col("original_cmd").alias("originalCMD"),
        "type", F.col("opra_type").alias("Do"), F.col("target_userid").alias("targetUserId"),
        "original", "now", "abnormal",
        C.integer_or_zero(F.col("data_class"), "int").alias("Classes"),
        F.col("database_name").alias("Databasename"), F.col("table_name").alias("Tablename"),
        F.col("field_name").alias("Fieldname"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """One cell per row key: the latest version (ties: the greatest qualifier)."""
    best = F.max_by(F.struct("qualifier", "cell_time", "value"), F.struct("cell_time", "qualifier"))
    return cells.groupBy("row_key").agg(best.alias("_c")).select("row_key", "_c.qualifier", "_c.cell_time", "_c.value")
