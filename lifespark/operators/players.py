"""Handles that are spellings of one player.

Two handles belong together when they differ only in case, by Unicode's full
rules, and in white space at their ends. Accents and inner spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"


def respelled(log: DataFrame, registry: DataFrame) -> DataFrame:
    """``(user_id, player_id, n_rows)`` for every handle of the log or the registry that
    has another spelling.

    ``n_rows`` are its log rows. A player goes by the spelling with most of them,
    ties by the smallest in binary order.
    """
    rows = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = registry.select("user_id", F.lit(0).cast("long").alias("n_rows")).distinct()
    key = F.upper(F.btrim("user_id", F.lit(WHITE_SPACE)))
    handles = rows.unionByName(known).where(key != "").groupBy("user_id", key.alias("key")).agg(F.sum("n_rows").alias("n_rows"))
    first = F.min(F.struct((-F.col("n_rows")).alias("less"), F.col("user_id").alias("player_id")))
    players = handles.groupBy("key").agg(first["player_id"].alias("player_id"), F.count(F.lit(1)).alias("spellings"))
    return handles.join(players.where("spellings > 1").drop("spellings"), "key").select("user_id", "player_id", "n_rows")


def as_players(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """``rows`` with each respelled ``user_id`` replaced by its player's, so that a run
    counts each player once. Other columns and the number of rows stay."""
    names = mapping.select(F.col("user_id").alias("_spelling"), F.col("player_id").alias("_player"))
    joined = rows.join(names, F.col("user_id") == F.col("_spelling"), "left")
    return joined.withColumn("user_id", F.coalesce("_player", "user_id")).select(*rows.columns)
