"""Malformed text uploads, graphs without candidates, and large shards."""

import pytest
from pyspark.sql import functions as F

from amity.operators import metrics
from amity.plans import mining
from amity.sources import store


def write_lines(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_mining_without_candidates(spark, scratch):
    lists = spark.createDataFrame([(1, [(2, 0)]), (2, [(1, 0)])], "user_id long, friends array<struct<friend_id long, mask long>>")
    out = mining.mine_candidate_pairs(spark, lists, scratch)
    found = store.read_pair_counts(spark, out.pair_counts)
    assert found.count() == 0 and found.columns == ["person1", "person2", "slot_counts", "common_friends", "shard"]


def test_curve_of_a_few_scores(spark):
    scored = spark.createDataFrame([(0.9, 1.0), (0.4, 0.0), (0.4, 1.0)], "score double, label double")
    assert metrics.cumulative_counts(scored).where(F.col("tp") == 2).count() >= 1
