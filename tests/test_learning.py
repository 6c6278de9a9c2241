"""Models learn a planted signal, and the whole job runs from text files."""

import gzip
from pathlib import Path

import pytest

from amity.config import FlowConfig, MiningConfig, ModelConfig
from amity.operators import metrics, models
from amity.operators.vectors import COMPACT_FEATURES, WIDE_FEATURES
from amity.plans import recommend, training

QUICK = dict(train_fraction=0.5, forest_trees=5, forest_depth=3, boost_rounds=3, boost_depth=2, logistic_iterations=20, train_shards=())


@pytest.fixture(scope="module")
def split(spark):
    # Made-up examples: friends share more friends than others do, with some overlap.
    rows = []
    for k in range(400):
        common = float(9 + k % 20)
        label = float(common + (k * 7 % 5) > 21)
        wide = [0.0] * len(WIDE_FEATURES)
        wide[WIDE_FEATURES.index("common_friends")] = common
        rows.append((k, k + 1000, label, wide, [common] + [0.0] * (len(COMPACT_FEATURES) - 1)))
    examples = spark.createDataFrame(rows, "person1 long, person2 long, label double, wide array<double>, compact array<double>")
    return models.split_examples(examples, ModelConfig(**QUICK))


@pytest.mark.parametrize("scorer", ["random_forest", "boosted_trees", "logistic", "blend", "vote_blend"])
def test_models_learn(split, scratch, scorer):
    scored = training.scorer_validation(split, training.TrainingOutput(scratch), ModelConfig(scorer=scorer, **QUICK))
    assert metrics.area_under_roc(scored).first().auc > 0.85


def test_blend_is_the_mean_of_its_parts(spark):
    forest = spark.createDataFrame([(1, 2, 1.0, 0.25), (1, 3, 0.0, 0.5)], "person1 long, person2 long, label double, score double")
    logistic = spark.createDataFrame([(1, 2, 1.0, 0.75)], forest.schema)
    assert [(r.forest, r.logistic, r.score) for r in models.blend_scores(forest, logistic).collect()] == [(0.25, 0.75, 0.5)]
    assert models.blend_scores(forest, models.logistic_vote(logistic)).first().score == 0.625


def write_uploads(scratch, befriended):
    """Made-up uploads: twenty users who share twelve friends; ``befriended`` users also list each other."""
    shared = [(f, 0) for f in range(1000, 1012)]
    lines = [f"{u}\t{{{','.join(f'({f},{m})' for f, m in shared + [(o, 0) for o in befriended if o != u and u in befriended])}}}"
             for u in range(1, 21)]
    Path(scratch, "friends.txt").write_text("\n".join(lines) + "\n")
    Path(scratch, "profiles.txt").write_text("\n".join("\t".join([str(u)] + ["1"] * 10) for u in range(1, 21)) + "\n")
    return f"{scratch}/friends.txt", f"{scratch}/profiles.txt"


@pytest.mark.parametrize("befriended,cut", [(range(1, 15), True), ((), False)])
def test_from_text_to_lists(spark, scratch, befriended, cut):
    friends, profiles = write_uploads(scratch, befriended)
    cfg = FlowConfig(mining=MiningConfig(max_group=5), model=ModelConfig(**QUICK))
    recs = recommend.recommend_from_text(spark, friends, profiles, f"{scratch}/work", cfg).orderBy("user_id", "rank").collect()
    assert {r.user_id for r in recs} <= {7, 18}
    assert all((r.threshold is not None) == cut and (not cut or r.score >= r.threshold) for r in recs)
    if not cut:
        assert [r.candidate_id for r in recs if r.user_id == 7] == [u for u in range(1, 21) if u != 7]
    lines = [line for f in sorted(Path(scratch, "work/lines").rglob("*.gz")) for line in gzip.open(f, "rt").read().splitlines()]
    wanted = {}
    for r in recs:
        wanted.setdefault(r.user_id, [str(r.user_id)]).append(str(r.candidate_id))
    assert lines == ["\t".join(wanted[u]) for u in sorted(wanted)]
