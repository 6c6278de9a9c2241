"""Hand-checkable cases built in the test: graph mining, profiles, metrics, ranking, text input."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from amity import schemas
from amity.config import MiningConfig, ModelConfig, TargetConfig
from amity.operators import graph, metrics, models, profiles, ranking
from amity.operators.vectors import WIDE_FEATURES, to_vector
from amity.plans import mining, recommend
from amity.sources import store

SMALL = MiningConfig(min_degree=2, max_degree=4, min_group=2, max_group=4, more_than=1)


def lists_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FRIEND_LISTS)


@pytest.fixture()
def small_graph(spark):
    # Made-up friend lists: six users, three shared hubs with masks 0, 8 and 2.
    rows = [
        (7, [(18, 0), (100, 0), (101, 8), (102, 2)]),
        (18, [(7, 0), (100, 0), (101, 8)]),
        (20, [(100, 0), (101, 8), (102, 2)]),
        (29, [(20, 0), (100, 0), (101, 4), (102, 2)]),
        (30, [(100, 0)]),
        (31, [(7, 0), (18, 0), (100, 0), (101, 8), (102, 2)]),
    ]
    return graph.clean_friend_lists(lists_df(spark, rows))


def counts_of(clean, cfg=SMALL):
    groups = graph.hub_groups(graph.member_edges(clean, cfg), cfg)
    pairs = graph.common_friend_counts(graph.hub_member_pairs(groups, 4), cfg)
    return {(r.person1, r.person2): (r.common_friends, list(r.slot_counts)) for r in pairs.collect()}


def test_pair_counts_by_hand(small_graph):
    counts = counts_of(small_graph)
    assert counts[(7, 18)][0] == 2 and counts[(7, 18)][1][0] == 1 and counts[(7, 18)][1][2] == 1
    assert counts[(7, 20)][0] == 3
    assert counts[(7, 29)][0] == 2
    assert counts[(18, 20)][0] == 2
    assert counts[(18, 29)][0] == 1
    assert counts[(20, 29)][0] == 2
    # Users 30 (one friend) and 31 (five friends) are outside the degree bounds.
    assert not any(30 in k or 31 in k for k in counts)


def test_packed_pairs_are_all_pairs(spark):
    # Ids that need few and many bits, some of them negative.
    ids = [-2**62, -3, 7, 2**31 - 1, 2**31, 2**33 + 5, 2**62]
    members = lambda chosen, slot: [(user, slot) for user in chosen]
    groups = spark.createDataFrame([(1, 0, 0, members(ids, 0)), (2, 9, 2, members(ids[2:5], 2)), (3, 9, 2, members(ids[:1], 2))],
                                   "hub_id long, mask long, slot int, members array<struct<user_id: long, slot: int>>")
    rows = lambda df: sorted(tuple(r) for r in df.select("person1", "person2", "slot").collect())
    pairs = graph.hub_member_pairs(groups)
    assert rows(graph.pairs_by_person(groups, 3)) == rows(pairs) and pairs.count() == 24
    wanted = lambda user: user.isin(7, 2**33 + 5)
    assert rows(graph.pairs_by_person(groups, 3, wanted=wanted)) == rows(pairs.where(wanted(F.col("person1")) | wanted(F.col("person2"))))


def test_labels_are_counted_with_the_pairs(spark, scratch):
    # Made-up lists: ids with equal and other high bits, and friendships listed by the smaller id, the larger one, both or none.
    far = 2**33 + 5
    shared = [(100, 0), (101, 8), (102, 2)]
    clean = graph.clean_friend_lists(lists_df(spark, [
        (-3, shared + [(7, 0), (far, 1)]), (7, shared + [(18, 3)]), (18, shared + [(-3, 0), (7, 0)]), (far, shared + [(18, 0), (500, 0)])]))
    cfg = MiningConfig(min_degree=1, max_degree=5, more_than=1)
    counts = graph.common_friend_counts(mining.member_pairs(spark, clean, f"{scratch}/plain", cfg), cfg)
    expected = graph.label_pairs(counts, graph.positive_pairs(clean))
    rows = lambda df: sorted(tuple(r) for r in df.select("person1", "person2", "slot_counts", "common_friends", "label").collect())
    found = graph.labelled_friend_counts(mining.member_pairs(spark, clean, f"{scratch}/all", cfg, labelled=True), cfg)
    assert rows(found) == rows(expected) and sorted(r[-1] for r in rows(found)) == [0, 0, 0, 1, 1, 1]
    wanted = lambda user: user == far
    some = graph.labelled_friend_counts(mining.member_pairs(spark, clean, f"{scratch}/some", cfg, wanted, True), cfg)
    assert rows(some) == rows(expected.where(wanted(F.col("person1")) | wanted(F.col("person2"))))


def test_counted_groups_give_all_pairs_without_a_stored_group(spark, small_graph, scratch):
    rows = lambda df: sorted(tuple(r) for r in df.select("person1", "person2", "slot").collect())
    cfg = MiningConfig(min_degree=1, max_degree=5, min_group=2, max_group=4, more_than=1)    # friend 100 is listed too often
    groups = graph.hub_groups(graph.member_edges(small_graph, cfg), cfg)
    found = rows(mining.member_pairs(spark, small_graph, scratch, cfg))
    assert found == rows(graph.hub_member_pairs(groups)) and len(found) > 5
    assert os.listdir(scratch) == ["crowded_codes"]


def test_shared_friends_of_near_and_far_ids(spark, scratch):
    # Made-up lists of users whose ids differ in few and many bits; friends 1 and 2 are popular.
    lists = {7: [1, 2, 3, 4], 9: [1, 2, 3], 2**40: [1, 2, 4], 2**40 + 1: [2, 3, 4], -2**50: [1, 5, 4]}
    clean = graph.clean_friend_lists(lists_df(spark, [(user, [(friend, 0) for friend in ids]) for user, ids in lists.items()]))
    found = mining.mine_all_candidate_pairs(spark, clean, scratch, MiningConfig(more_than=1, max_group=3)).collect()
    shared = {(a, b): len(set(lists[a]) & set(lists[b])) for a in lists for b in lists if a < b}
    assert {(r.person1, r.person2): r.common_friends for r in found} == {pair: n for pair, n in shared.items() if n > 1}


def test_slots_are_counted_up_to_the_longest_list(spark):
    cfg = MiningConfig(max_degree=7)
    pairs = spark.range(7 * cfg.slots).select(F.lit(1).alias("person1"), F.lit(2).alias("person2"), (F.col("id") % cfg.slots).cast("int").alias("slot"))
    assert tuple(graph.common_friend_counts(pairs, cfg).first()) == (1, 2, [7] * cfg.slots, 7 * cfg.slots)


def test_lists_of_single_uploads_are_cleaned_in_place(spark, scratch):
    rows = [(user, [(user, 1), (5, None), (user + 1, 2), (user + 1, 9)]) for user in range(10, 40)]
    lists = lists_df(spark, rows + rows[:7] + rows[:1]).repartition(8)
    clean = mining.cleaned_lists(spark, lists, scratch)
    assert sorted(clean.collect()) == sorted(graph.clean_friend_lists(lists).collect()) and clean.count() == 30
    assert spark.read.parquet(f"{scratch}/repeated_users").count() == 7


def test_friend_only_grouping(small_graph):
    cfg = MiningConfig(min_degree=2, max_degree=4, max_group=4, match_mask=False, more_than=1)
    groups = graph.hub_groups(graph.member_edges(small_graph, cfg), cfg)
    pairs = graph.common_neighbour_counts(graph.hub_member_pairs(groups))
    got = {(r.person1, r.person2): r.common_friends for r in pairs.collect()}
    assert got[(7, 29)] == 3 and got[(18, 29)] == 2 and got[(20, 29)] == 3


def test_hub_cap_drops_groups_whole(small_graph):
    cfg = MiningConfig(min_degree=2, max_degree=4, max_group=3, more_than=1)
    cands = graph.filter_candidates(counts_df(small_graph, cfg), cfg).collect()
    assert [(r.person1, r.person2, r.common_friends) for r in cands] == [(7, 20, 2)]


def counts_df(clean, cfg):
    groups = graph.hub_groups(graph.member_edges(clean, cfg), cfg)
    return graph.common_friend_counts(graph.hub_member_pairs(groups), cfg)


def test_direction_rule_for_positives(small_graph):
    pos = {(r.person1, r.person2) for r in graph.positive_pairs(small_graph).collect()}
    assert (7, 18) in pos
    # Only 29 lists 20, so (20, 29) is not a positive; 31 lists 7 and 18 but is the larger id.
    assert (20, 29) not in pos and (7, 31) not in pos


def test_model_free_lists_by_hand(small_graph):
    cands = graph.filter_candidates(counts_df(small_graph, SMALL), SMALL)
    recs = recommend.recommend_by_common_friends(cands, small_graph, TargetConfig())
    got = {}
    for r in recs.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.candidate_id)
    assert got == {7: [20, 29], 18: [20], 29: [7, 20]}


def test_clean_lists_rules(spark):
    # Made-up upload: a self entry, a repeated friend with a null and a larger mask,
    # an empty list, and the same row uploaded twice.
    rows = [(5, [(9, None), (5, 3), (9, 4), (2, 1)]), (6, []), (5, [(9, None), (5, 3), (9, 4), (2, 1)])]
    clean = {r.user_id: [(e.friend_id, e.mask) for e in r.friends]
             for r in graph.clean_friend_lists(lists_df(spark, rows)).collect()}
    assert clean == {5: [(2, 1), (9, 4)], 6: []}


def test_null_friend_id_fails(spark, scratch):
    rows = [(1, [(None, 0)])]
    lists_df(spark, rows).write.parquet(f"{scratch}/friend_lists.parquet")
    from amity.sources import tables
    with pytest.raises(Exception):
        graph.clean_friend_lists(tables.friend_lists(spark, scratch)).collect()


def test_mask_slot_boundaries(spark):
    masks = [0, 2, 3, 7, 8, 20, 21, 54, 55, 485165195, 485165196, -4]
    df = spark.createDataFrame([(1, i + 10, m) for i, m in enumerate(masks)], "user_id long, friend_id long, mask long")
    slots = [r.slot for r in graph.assign_mask_slots(df).orderBy("friend_id").collect()]
    assert slots == [0, 0, 1, 1, 2, 2, 3, 3, 4, 19, 19, 0]


def test_profile_features_by_hand(spark):
    prof = spark.createDataFrame([
        (7, 5000, 14000, 1, 1, 10, 3, 2, 19, 2008, 1983),
        (18, 5100, 14000, 2, 1, 11, 3, 2, 19, 2008, 1983),
    ], schemas.PROFILES)
    pairs = spark.createDataFrame([(7, 18), (7, 20), (20, 29)], "person1 long, person2 long")
    feats = profiles.pair_features(profiles.attach_profiles(pairs, profiles.clean_profiles(prof)))
    got = {(r.person1, r.person2): [r[f] for f in profiles.PROFILE_FEATURES] for r in feats.collect()}
    assert got[(7, 18)] == [100, 0, 1, 0, 1, 0, 1, 1, 1, 0, 1, 1]
    assert got[(7, 20)] == [5000, 0, 0, 0, 0, 14000, 0, 0, 0, 0, 0, 0]
    assert got[(20, 29)] == [0, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1, 1]


def test_clean_profiles_pick_largest_tuple(spark):
    # Made-up conflicting uploads for one user: the larger acc_create wins; null region becomes 0.
    prof = spark.createDataFrame([
        (1, 10, 100, 1, 5, 7, None, 1, 1, 2000, 1970),
        (1, 10, 200, 1, 5, None, None, 1, 1, 2000, 1970),
        (1, 10, 200, 1, 5, None, None, 1, 1, 2000, 1970),
    ], schemas.PROFILES)
    row = profiles.clean_profiles(prof).collect()
    assert len(row) == 1 and row[0].acc_create == 200 and row[0].location == 0 and row[0].region == 0
    conflicts = profiles.profile_conflicts(prof).collect()
    assert conflicts[0].rows == 2 and list(conflicts[0].differing) == ["acc_create", "location"]


SCORES = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.6, 1.0), (0.4, 0.0), (0.3, 0.0), (0.2, 1.0), (0.1, 0.0)]


@pytest.mark.parametrize("buckets", [1, 3, 256])
def test_threshold_curve_by_hand(spark, buckets):
    scored = spark.createDataFrame(SCORES, "score double, label double")
    curve = {r.threshold: r for r in metrics.threshold_curve(scored, buckets=buckets).collect()}
    assert (curve[0.8].tp, curve[0.8].fp) == (2, 1)
    assert curve[0.6].f1 == pytest.approx(0.75)
    assert curve[0.2].f_beta == pytest.approx(0.869565, abs=1e-6)
    assert curve[0.9].f_beta == pytest.approx(0.294118, abs=1e-6)
    auc = metrics.area_under_roc(scored, buckets=buckets).first().auc
    assert auc == pytest.approx(0.71875)


def test_best_threshold_and_report(spark):
    scored = spark.createDataFrame(SCORES, "score double, label double")
    curve = metrics.threshold_curve(scored)
    best = metrics.best_threshold(curve).first()
    assert best.threshold == 0.2 and best.f_beta == pytest.approx(0.869565, abs=1e-6)
    report = {r.metric: (r.threshold, r.value) for r in metrics.metrics_report(curve, metrics.area_under_roc(scored)).collect()}
    assert report["precision"] == (0.9, 1.0)
    assert report["recall"][0] == 0.2 and report["recall"][1] == 1.0
    assert report["f1"][0] == 0.6
    assert report["auc"][0] is None and report["auc"][1] == pytest.approx(0.71875)


def test_score_histogram_counts_every_row(spark):
    # Odd rows: scores on bin edges, below 0, above 1 and missing.
    rows = [(1.0, 1.0), (0.75, 1.0), (0.5, 1.0), (None, 1.0), (0.25, 0.0), (0.0, 0.0),
            (-0.3, 0.0), (1.7, 0.0), (0.1, 0.0)]
    scored = spark.createDataFrame(rows, "score double, label double")
    hist = {(r.label, r.bin): r for r in metrics.score_histogram(scored, bins=4).collect()}
    assert len(hist) == 9
    pairs = {k: r.pairs for k, r in hist.items()}
    assert pairs == {(0.0, 0): 3, (0.0, 1): 1, (0.0, 2): 0, (0.0, 3): 1,
                     (1.0, 0): 0, (1.0, 1): 0, (1.0, 2): 1, (1.0, 3): 2, (1.0, None): 1}
    assert sum(pairs.values()) == len(rows)
    assert (hist[(0.0, 1)].lower, hist[(0.0, 1)].upper) == (0.25, 0.5)
    assert hist[(1.0, 3)].share == pytest.approx(0.5)
    assert hist[(0.0, 2)].share == 0.0


def test_auc_is_null_with_one_label(spark):
    scored = spark.createDataFrame([(0.5, 1.0), (0.7, 1.0)], "score double, label double")
    assert metrics.area_under_roc(scored).first().auc is None
    assert metrics.area_under_roc_binned(scored).first().auc is None


def test_binned_auc_close_to_exact(spark):
    df = spark.range(20000).select(
        (F.rand(3) + F.when(F.col("id") % 7 == 0, 0.4).otherwise(0.0)).alias("score"),
        (F.col("id") % 7 == 0).cast("double").alias("label"))
    exact = metrics.area_under_roc(df).first().auc
    binned = metrics.area_under_roc_binned(df, bins=1000).first().auc
    assert abs(exact - binned) <= 0.002


def test_ndcg_by_hand(spark):
    recs = spark.createDataFrame([(7, 20, 2.0, 1), (7, 29, 2.0, 2), (29, 7, 2.0, 1), (29, 20, 2.0, 2)],
                                 "user_id long, candidate_id long, score double, rank int")
    truth = spark.createDataFrame([(7, 29), (18, 20), (29, 7)], "user_id long, friend_id long")
    row = metrics.ndcg_at_k(recs, truth, 100).first()
    assert row.users == 3 and row.ndcg == pytest.approx(0.543643, abs=1e-6)


def test_top_k_ties_keep_lower_ids(spark):
    rows = [(7, c, 1.0) for c in range(200, 99, -1)]
    top = ranking.top_k_per_user(spark.createDataFrame(rows, "user_id long, candidate_id long, score double"), 100)
    got = [r.candidate_id for r in top.orderBy("rank").collect()]
    assert got == list(range(100, 200))


def test_lines_and_export(spark, scratch):
    recs = spark.createDataFrame([(106, 3, 1.0, 1), (7, 9, 2.0, 1), (7, 4, 1.0, 2), (18, 5, 1.0, 1)],
                                 "user_id long, candidate_id long, score double, rank int")
    lines = [r.line for r in ranking.format_recommendations(recs).collect()]
    assert lines == ["7\t9\t4", "18\t5", "106\t3"]
    store.export_lines(ranking.format_recommendations(recs), f"{scratch}/out", single_file=True)
    latest = store.latest_export(spark, f"{scratch}/out")
    part = [f for f in os.listdir(latest.replace("file:", "")) if f.endswith(".gz")]
    with gzip.open(os.path.join(latest.replace("file:", ""), part[0]), "rt") as fh:
        assert fh.read().splitlines() == lines


def test_split_is_reproducible(spark):
    ex = spark.range(20000).select((F.col("id") * 3).alias("person1"), (F.col("id") * 3 + 1).alias("person2"))
    a = models.split_examples(ex, ModelConfig()).where("split = 'train'")
    b = models.split_examples(ex.repartition(7), ModelConfig()).where("split = 'train'")
    n = a.count()
    assert 1800 <= n <= 2200
    assert a.join(b, ["person1", "person2"], "left_anti").count() == 0


def test_vector_metadata_marks_flags(spark):
    df = spark.createDataFrame([([0.0] * 33,)], "wide array<double>")
    meta = to_vector(df, "wide", WIDE_FEATURES).schema["features"].metadata["ml_attr"]
    nominal = sorted(a["idx"] for a in meta["attrs"]["nominal"])
    assert nominal == [22, 23, 24, 25, 27, 28, 29, 30, 31, 32] and meta["num_attrs"] == 33


def test_mining_restart_gives_same_rows(spark, small_dir, scratch):
    from amity.sources import tables
    lists = tables.friend_lists(spark, small_dir)
    cfg = MiningConfig(shards_per_pass=40)
    out = mining.MiningOutput(f"{scratch}/work")
    clean = mining.store_clean_lists(spark, lists, out)
    groups = mining.store_hub_groups(spark, clean, out, cfg)
    # A first pass finishes, then the run stops; the rerun skips it and finishes the rest.
    store.write_pair_counts(
        graph.filter_candidates(graph.common_friend_counts(
            graph.hub_member_pairs(groups, 4, F.pmod("person1", F.lit(107)).isin(list(range(40))))), cfg),
        out.pair_counts)
    store.mark_done(spark, out.work, "pair_counts", list(range(40)))
    mining.mine_candidate_pairs(spark, lists, out.work, cfg)
    resumed = store.read_pair_counts(spark, out.pair_counts)
    fresh = mining.mine_candidate_pairs(spark, lists, f"{scratch}/fresh", MiningConfig())
    expect = store.read_pair_counts(spark, fresh.pair_counts)
    assert resumed.count() == expect.count()
    assert resumed.select("person1", "person2").distinct().count() == resumed.count()
    assert resumed.exceptAll(expect).count() == 0


def test_ndcg_by_threshold_matches_cut_lists(spark):
    # Made-up uncut lists: user 7 has three candidates, user 29 two; user 18 has none.
    recs = spark.createDataFrame(
        [(7, 20, 0.9, 1), (7, 29, 0.6, 2), (7, 31, 0.2, 3), (29, 7, 0.8, 1), (29, 20, 0.4, 2)],
        "user_id long, candidate_id long, score double, rank int")
    truth = spark.createDataFrame([(7, 29), (7, 31), (18, 20), (29, 20)], "user_id long, friend_id long")
    sweep = [0.0, 0.5, 0.7, 0.95]
    rows = {r.threshold: r for r in metrics.ndcg_by_threshold(recs, truth, sweep, 100).collect()}
    assert sorted(rows) == sweep
    for t in sweep:
        cut = recs.where(F.col("score") >= t)
        expected = metrics.ndcg_at_k(cut, truth, 100).first()
        assert rows[t].ndcg == pytest.approx(expected.ndcg)
        assert rows[t].users == expected.users == 3
        assert rows[t].recommended == cut.count()
    assert rows[0.5].hits == 1 and rows[0.0].hits == 3 and rows[0.95].hits == 0
