"""Clustering, random walks, latent factors, explanations and calibrated scores."""

import random
from collections import defaultdict

import numpy as np
import pytest

from amity import schemas
from amity.operators import  graph, ranking


def groups_of_friends(seed, groups=4, size=30):
    """Made-up lists: users know many others of their group, a few beyond it, and a celebrity."""
    draw = random.Random(seed)
    lists = {}
    for user in range(groups * size):
        own = [f for f in range(user // size * size, (user // size + 1) * size) if f != user]
        lists[user] = set(draw.sample(own, 12)) | {draw.randrange(groups * size), 5000} - {user}
    return lists


def as_clean(spark, lists):
    return graph.clean_friend_lists(spark.createDataFrame([(u, [(f, 0) for f in own]) for u, own in lists.items()], schemas.FRIEND_LISTS))


def beside(lists):
    found = defaultdict(set)
    for user, own in lists.items():
        for friend in own:
            found[user].add(friend)
            found[friend].add(user)
    return found


def test_shared_friends_by_popularity(spark):
    lists = groups_of_friends(3, 2, 20)
    rows = [(a, b, 1) for a in range(0, 40, 3) for b in (a + 1, 900)] + [(1, 0, 2)]
    found = ranking.explain_recommendations(spark.createDataFrame(rows, "user_id long, candidate_id long, rank int"), as_clean(spark, lists)).collect()
    times = {f: sum(f in own for own in lists.values()) for own in lists.values() for f in own}
    assert len(found) == len(rows)
    for r in found:
        assert r.shared_friends == sorted(lists.get(r.user_id, set()) & lists.get(r.candidate_id, set()), key=lambda f: (times[f], f))
