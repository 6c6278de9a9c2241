"""Data-quality and shape reports over the uploaded and the clean graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.config import MiningConfig
from amity.operators.graph import explode_edges

_DEFAULT = MiningConfig()


def degree_distribution(clean: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Number of core users per clean list length, and whether that length mines pairs."""
    degree = F.size("friends").cast("bigint")
    return clean.groupBy(degree.alias("degree")).agg(F.count(F.lit(1)).alias("users")).withColumn(
        "in_mining", F.col("degree").between(cfg.min_degree, cfg.max_degree)
    )


def friend_popularity(clean: DataFrame) -> DataFrame:
    """How many core users list each id, with how many masks, and whether it owns a list.

    ``listed_by`` is a partial/final count, so a celebrity listed by a large
    share of users costs one counter, not a large group.  The distinct-mask
    count goes through (friend_id, mask) pairs first for the same reason.
    """
    edges = explode_edges(clean)
    by_mask = edges.groupBy("friend_id", "mask").agg(F.count(F.lit(1)).alias("n"))
    per_friend = by_mask.groupBy("friend_id").agg(
        F.sum("n").cast("bigint").alias("listed_by"), F.count(F.lit(1)).alias("masks")
    )
    core = clean.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("_core"))
    n_core = clean.agg(F.count(F.lit(1)).alias("_n"))
    return _with_share(per_friend.join(core, "friend_id", "left"), n_core)


def _with_share(per_friend: DataFrame, n_core: DataFrame) -> DataFrame:
    # The number of core users is one row; it is joined as a broadcast on a constant key.
    total = n_core.select(F.lit(1).alias("_k"), "_n")
    keyed = per_friend.withColumn("_k", F.lit(1))
    joined = keyed.join(F.broadcast(total), "_k")
    return joined.select(
        "friend_id", "listed_by", "masks",
        F.coalesce("_core", F.lit(False)).alias("is_core"),
        (F.col("listed_by") / F.col("_n")).alias("share"),
    )


def friend_list_quality_report(lists: DataFrame, clean: DataFrame,
                               cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Counts of upload defects: repeats, empty lists, self entries, duplicates, null masks, sizes."""
    distinct_rows = lists.groupBy("user_id").agg(F.first("friends").alias("friends"))
    entries = distinct_rows.select("user_id", F.inline("friends"))
    raw = lists.agg(F.count(F.lit(1)).alias("rows"))
    per_row = distinct_rows.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.size("friends") == 0).alias("empty_list"),
    )
    per_entry = entries.agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("friend_id") == F.col("user_id")).alias("self_entry"),
        F.count_if(F.col("mask").isNull()).alias("null_mask"),
    )
    distinct_entries = entries.select("user_id", "friend_id").distinct().agg(
        F.count(F.lit(1)).alias("distinct_entries")
    )
    sizes = clean.agg(
        F.count_if(F.size("friends") > cfg.max_degree).alias("over"),
        F.count_if(F.size("friends") < cfg.min_degree).alias("under"),
    )
    one = raw.withColumn("_k", F.lit(1))
    for part in (per_row, per_entry, distinct_entries, sizes):
        one = one.join(F.broadcast(part.withColumn("_k", F.lit(1))), "_k")
    kinds = [
        ("repeated_row", F.col("rows") - F.col("distinct_rows")),
        ("empty_list", F.col("empty_list")),
        ("self_entry", F.col("self_entry")),
        ("repeated_friend", F.col("entries") - F.col("distinct_entries")),
        ("null_mask", F.col("null_mask")),
        (f"over_{cfg.max_degree}", F.col("over")),
        (f"under_{cfg.min_degree}", F.col("under")),
    ]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("defect"), F.coalesce(v, F.lit(0)).cast("bigint").alias("n"))
        for name, v in kinds
    ])))
