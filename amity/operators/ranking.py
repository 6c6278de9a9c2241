"""Ranking operators: target pairs, directed candidates, threshold cut, top-k and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.config import TargetConfig
from amity.functions import is_target

_DEFAULT = TargetConfig()


def filter_target_pairs(pairs: DataFrame, cfg: TargetConfig = _DEFAULT) -> DataFrame:
    """Pairs where either end is a target user."""
    return pairs.where(
        is_target(F.col("person1"), cfg.modulus, cfg.remainder)
        | is_target(F.col("person2"), cfg.modulus, cfg.remainder)
    )


def direct_pairs(scored: DataFrame, score: str = "score") -> DataFrame:
    """Two directed rows per scored pair, one per receiving user, with the same score.

    One ``inline`` over a two-element array keeps a single scan of the input
    (a union would evaluate the scoring plan twice).
    """
    return scored.select(
        F.inline(F.array(
            F.struct(F.col("person1").alias("user_id"), F.col("person2").alias("candidate_id"),
                     F.col(score).cast("double").alias("score")),
            F.struct(F.col("person2").alias("user_id"), F.col("person1").alias("candidate_id"),
                     F.col(score).cast("double").alias("score")),
        ))
    )


def direct_to_targets(pairs: DataFrame, score: str = "score",
                      cfg: TargetConfig = _DEFAULT) -> DataFrame:
    """Directed rows only towards ends that are target users (one row per target end)."""
    return direct_pairs(pairs, score).where(
        is_target(F.col("user_id"), cfg.modulus, cfg.remainder)
    )


def target_users(users: DataFrame, cfg: TargetConfig = _DEFAULT, column: str = "user_id") -> DataFrame:
    """Rows of target users."""
    return users.where(is_target(F.col(column), cfg.modulus, cfg.remainder))


def filter_by_threshold(directed: DataFrame, threshold, cfg: TargetConfig = _DEFAULT) -> DataFrame:
    """Directed rows whose receiver is a target user and whose score reaches ``threshold``.

    ``threshold`` is a number or a one-row DataFrame with a ``threshold`` column
    (joined as a broadcast of one row, so nothing passes through the driver).
    """
    targets = directed.where(is_target(F.col("user_id"), cfg.modulus, cfg.remainder))
    if isinstance(threshold, DataFrame):
        cut = F.broadcast(threshold.select(F.col("threshold").alias("_t")).limit(1))
        return targets.join(cut, F.col("score") >= F.col("_t"), "left_semi")
    return targets.where(F.col("score") >= F.lit(float(threshold)))


def top_k_per_user(directed: DataFrame, k: int = 100) -> DataFrame:
    """Each user's ``k`` best candidates by score, ties to the lower candidate id.

    The ``row_number() <= k`` filter becomes a window group limit that also runs
    before the shuffle, so a user with a huge candidate set ships at most ``k``
    rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("candidate_id"))
    ranked = directed.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "user_id", "candidate_id", "score", F.col("rank").cast("int").alias("rank")
    )


def explain_recommendations(recs: DataFrame, clean: DataFrame) -> DataFrame:
    """Add ``shared_friends``: ids on both users' lists, those on the fewest lists first, ties to the lower id.

    Takes any rows with ``user_id`` and ``candidate_id``; pairs that share nobody get an empty array.
    """
    entries = clean.select("user_id", F.explode("friends.friend_id").alias("friend_id"))
    popularity = entries.groupBy("friend_id").agg(F.count(F.lit(1)).alias("listed_by"))
    pairs = recs.select(F.least("user_id", "candidate_id").alias("one"), F.greatest("user_id", "candidate_id").alias("other")).distinct()
    shared = pairs.join(entries.toDF("one", "friend_id"), "one").join(entries.toDF("other", "friend_id"), ["other", "friend_id"])
    listed = shared.join(popularity, "friend_id").groupBy("one", "other") \
        .agg(F.array_sort(F.collect_list(F.struct("listed_by", "friend_id")))["friend_id"].alias("shared_friends"))
    keyed = recs.withColumn("one", F.least("user_id", "candidate_id")).withColumn("other", F.greatest("user_id", "candidate_id"))
    none = F.array().cast("array<bigint>")
    return keyed.join(listed, ["one", "other"], "left").select(*recs.columns, F.coalesce("shared_friends", none).alias("shared_friends"))


def format_recommendations(recs: DataFrame) -> DataFrame:
    """One text line per user: user id then candidate ids in rank order, tab separated."""
    per_user = recs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "candidate_id"))).alias("_ranked")
    )
    line = F.concat_ws(
        "\t",
        F.col("user_id").cast("string"),
        F.array_join(F.transform("_ranked", lambda e: e["candidate_id"].cast("string")), "\t"),
    )
    return per_user.select("user_id", line.alias("line")).orderBy("user_id")
