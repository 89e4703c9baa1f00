"""Chains of grants: accounts whose roles go back to a watched account, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.sources.sinks import append_run, run_folder


def grants_by_name(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(giver, receiver, event_time) of all grants between two accounts.

    Some producers log account numbers; those on the watchlist are replaced by the listed login name.
    """
    grants = (history.where("is_auth_family AND opra_type = 'add' AND user_id != '' AND target_userid != ''")
              .select(F.col("user_id").alias("giver"), F.col("target_userid").alias("receiver"), "event_time").distinct())
    names = watchlist.where("username != ''").select(F.col("user_id").cast("string").alias("_number"), F.col("username").alias("_name")).distinct()
    for side in ("giver", "receiver"):
        grants = (grants.join(names, F.col(side) == F.col("_number"), "left")
                  .withColumn(side, F.coalesce("_name", side)).drop("_number", "_name"))
    return grants.where("giver != receiver").distinct()


def grant_chains(grants: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(origin, account, grants, reached_at) for each account at the end of a chain from a watched account.

    Each next grant of a chain is given later than the one before. Only the earliest time at which a chain reaches an
    account matters for what can follow, so each step goes on from accounts that the step before reached for the
    first time or earlier than known; cycles never do. The number of steps is that of the longest chain needed.
    """
    spark = grants.sparkSession
    save = lambda df, name: append_run(df, run_folder(spark, name))
    grants = save(grants, "grants")
    origins = watchlist.select(F.coalesce(F.expr("nullif(username, '')"), F.col("user_id").cast("string")).alias("origin")).distinct()
    reached = save(origins.join(grants, F.col("origin") == F.col("giver")).groupBy("origin", F.col("receiver").alias("account"))
                   .agg(F.min("event_time").alias("reached_at")).withColumn("grants", F.lit(1)), "reached")
    newly, step = reached, 1
    while not newly.isEmpty():
        step += 1
        later = (newly.join(grants, (F.col("account") == F.col("giver")) & (F.col("event_time") > F.col("reached_at")))
                 .where("receiver != origin").groupBy("origin", F.col("receiver").alias("account")).agg(F.min("event_time").alias("_time")))
        both = reached.join(later, ["origin", "account"], "full")
        better = F.coalesce(F.col("_time") < F.col("reached_at"), F.col("reached_at").isNull())
        state = save(both.select("origin", "account", F.when(better, F.col("_time")).otherwise(F.col("reached_at")).alias("reached_at"),
                                 F.coalesce("grants", F.lit(step)).alias("grants"), better.alias("_new")), "reached")
        reached, newly = state.drop("_new"), state.where("_new").drop("_new")
    return reached.select("origin", "account", "grants", "reached_at")
