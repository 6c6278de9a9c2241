"""Mining without size limits, incremental mining and upload streams."""

import random

import pytest
from pyspark.sql import functions as F

from amity import schemas
from amity.config import MiningConfig
from amity.operators import graph
from amity.plans import mining


def random_lists(seed):
    """Made-up lists: celebrities in most of them, two communities, one very long list."""
    draw = random.Random(seed)
    lists = {}
    for user in range(1, 61):
        stars = draw.sample(range(1000, 1012), draw.randint(0, 12))
        near = draw.sample(range(2000 + 100 * (user % 2), 2030 + 100 * (user % 2)), draw.randint(0, 12))
        lists[user] = {f: draw.choice([0, 0, 0, 9]) for f in stars + near}
    lists[61] = {f: 0 for f in [*range(1000, 1012), *range(2000, 2200), *range(5000, 6200)]}
    return lists


def brute_force(lists, more_than):
    found = {}
    for a in lists:
        for b in lists:
            n = sum(lists[b].get(f) == m for f, m in lists[a].items())
            if a < b and n > more_than:
                found[a, b] = n
    return found


def as_clean(spark, lists):
    return graph.clean_friend_lists(spark.createDataFrame([(u, list(f.items())) for u, f in lists.items()], schemas.FRIEND_LISTS))


def counts_of(df):
    return {(r.person1, r.person2): r.common_friends for r in df.collect()}


@pytest.mark.parametrize("max_group,more_than", [(5, 8), (5, 2), (2000, 8)])
def test_popular_friends_and_long_lists_count(spark, scratch, max_group, more_than):
    cfg = MiningConfig(max_group=max_group, more_than=more_than)
    lists = random_lists(more_than)
    found = mining.mine_all_candidate_pairs(spark, as_clean(spark, lists), scratch, cfg)
    assert counts_of(found) == brute_force(lists, more_than) and found.where(
        F.aggregate("slot_counts", F.lit(0).cast("bigint"), lambda a, x: a + x) != F.col("common_friends")).isEmpty()


def test_update_equals_new_mining(spark, scratch):
    cfg = MiningConfig(max_group=5, more_than=4)
    before, other = random_lists(1), random_lists(2)
    after = before | {u: other[u] for u in (3, 4, 17)} | {99: before[61]}
    stored = mining.mine_all_candidate_pairs(spark, as_clean(spark, before), f"{scratch}/before", cfg)
    changed = spark.createDataFrame([(3,), (4,), (17,), (99,)], "user_id long")
    found, report = mining.update_candidate_pairs(spark, stored, as_clean(spark, after), changed, f"{scratch}/after", cfg)
    old, new = brute_force(before, 4), brute_force(after, 4)
    assert counts_of(found) == new
    assert {(r.person1, r.person2): r.previous for r in found.collect()} == {p: old.get(p) for p in new}
    assert (report.first().added, report.first().removed) == (len(new.keys() - old.keys()), len(old.keys() - new.keys()))
    again, _ = mining.update_candidate_pairs(spark, found.drop("previous"), as_clean(spark, after), changed, f"{scratch}/again", cfg)
    assert counts_of(again) == new and again.where("previous is distinct from common_friends").isEmpty()
