"""Recommendation jobs: score every open target candidate, cut, rank and export.

The scored pairs are made directed (one row per receiving user), cut by the
stored threshold, ranked per user with a window group limit, stored, and
written as gzip text lines ordered by user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.config import FlowConfig, TargetConfig
from amity.operators import graph, models, profiles, ranking
from amity.operators.vectors import COMPACT_FEATURES, WIDE_FEATURES, feature_array
from amity.plans import ingest, mining, training
from amity.sources import store

_TARGETS = TargetConfig()


def open_target_pairs(cands: DataFrame, clean: DataFrame,
                      cfg: TargetConfig = _TARGETS) -> DataFrame:
    """Target candidates that are not yet friendships (direction rule of positives).

    Only friendships touching a target user can remove a target pair, so the
    known friendships are cut to those before the anti join's shuffle.  Candidates
    with a ``label`` need no such join.
    """
    if "label" in cands.columns:
        return ranking.filter_target_pairs(cands, cfg).where("label = 0").drop("label")
    known = ranking.filter_target_pairs(graph.candidate_friendships(clean), cfg)
    return graph.exclude_existing(ranking.filter_target_pairs(cands, cfg), known)


def recommend_by_common_friends(cands: DataFrame, clean: DataFrame,
                                cfg: TargetConfig = _TARGETS) -> DataFrame:
    """Each target user's ``k`` open candidates sharing the most friends."""
    directed = ranking.direct_pairs(open_target_pairs(cands, clean, cfg), "common_friends")
    targets = ranking.filter_by_threshold(directed, float("-inf"), cfg)
    return ranking.top_k_per_user(targets, cfg.k)


def recommend_by_common_friends_symmetric(cands: DataFrame, clean: DataFrame,
                                          cfg: TargetConfig = _TARGETS) -> DataFrame:
    """As :func:`recommend_by_common_friends`, never pairing users where either lists the other."""
    targets = ranking.filter_target_pairs(cands, cfg)
    open_pairs = targets.join(graph.listed_pairs(clean), ["person1", "person2"], "left_anti")
    directed = ranking.direct_to_targets(open_pairs, "common_friends", cfg)
    return ranking.top_k_per_user(directed, cfg.k)


def target_examples(open_pairs: DataFrame, clean_profiles: DataFrame) -> DataFrame:
    feats = profiles.pair_features(profiles.attach_profiles(open_pairs, clean_profiles))
    return feats.select(
        "person1", "person2",
        feature_array(WIDE_FEATURES).alias("wide"),
        feature_array(COMPACT_FEATURES).alias("compact"),
    )


def score_open_pairs(examples: DataFrame, scorer: str, fitted: dict) -> DataFrame:
    """Scores of open target pairs with the chosen scorer (``fitted`` maps name to model)."""
    keep = ["person1", "person2"]
    if scorer in ("blend", "vote_blend"):
        forest = models.score_with_forest(examples, fitted["random_forest"], keep)
        logistic = models.score_with_logistic(examples, fitted["logistic"], keep)
        if scorer == "vote_blend":
            logistic = models.logistic_vote(logistic)
        return forest.withColumnRenamed("score", "forest").join(
            logistic.withColumnRenamed("score", "logistic"), keep
        ).select(*keep, ((F.col("forest") + F.col("logistic")) / 2.0).alias("score"))
    if scorer == "random_forest":
        return models.score_with_forest(examples, fitted[scorer], keep)
    if scorer == "boosted_trees":
        return models.score_with_boosted(examples, fitted[scorer], keep)
    return models.score_with_logistic(examples, fitted[scorer], keep)


def rank_scored(scored: DataFrame, threshold: float | None, cfg: TargetConfig = _TARGETS) -> DataFrame:
    """Directed, cut at ``threshold`` (nothing passes when it is None) and ranked."""
    directed = ranking.direct_pairs(scored, "score")
    if threshold is None:
        return ranking.top_k_per_user(directed.where(F.lit(False)), cfg.k)
    return ranking.top_k_per_user(ranking.filter_by_threshold(directed, threshold, cfg), cfg.k)


def export_recommendations(spark: SparkSession, recs: DataFrame, out_dir: str,
                           single_file: bool = False) -> DataFrame:
    """Write gzip text lines, one per user, and return the lines read back.

    Files are written in parallel; ``single_file`` makes one file, in one task.
    """
    store.export_lines(ranking.format_recommendations(recs), out_dir, single_file)
    return store.read_export(spark, out_dir)


def recommend_from_text(spark: SparkSession, friend_text: str, profile_text: str, work: str,
                        cfg: FlowConfig = FlowConfig()) -> DataFrame:
    """From uploaded text files to gzip recommendation lists, without limits on lists or popularity.

    Everything is stored under ``work``: clean tables, candidates by shard,
    models, threshold, recommendations and their lines.  Every row has the
    ``threshold`` that was applied.  When the validation side holds no
    friendship there is none: a warning is logged and no score is cut.
    """
    clean, _ = ingest.ingest_friend_list_text(spark, friend_text, f"{work}/clean_friend_lists")
    clean_profiles = store.store_table(profiles.clean_profiles(ingest.ingest_profile_text(spark, profile_text)),
                                       f"{work}/clean_profiles")
    cands = mining.mine_all_candidate_pairs(spark, clean, work, cfg.mining)
    out = training.TrainingOutput(work)
    shards = list(cfg.model.train_shards)
    known = store.read_pair_counts(spark, f"{work}/pair_counts", shards or None)
    examples = store.store_table(training.example_rows(known, clean, clean_profiles, shards, cfg.mining), out.examples)
    report = training.train_link_model(spark, examples, out, cfg.model)
    threshold = training.tuned_threshold(spark, out, report)
    fitted = {name: training.load_model(name, out) for name in training.scorer_parts(cfg.model.scorer)}
    open_pairs = open_target_pairs(cands, clean, cfg.targets)
    scored = score_open_pairs(target_examples(open_pairs, clean_profiles), cfg.model.scorer, fitted)
    ranked = rank_scored(scored, float("-inf") if threshold is None else threshold, cfg.targets)
    recs = store.store_table(ranked.select("user_id", "candidate_id", "score", F.lit(threshold).cast("double").alias("threshold"), "rank"),
                             f"{work}/recommendations")
    export_recommendations(spark, recs, f"{work}/lines")
    return recs
