"""Model queries: split, forest, boosted trees, logistic, blend, training and recommendation jobs.

Each query mines the candidates, builds the training examples of the training
shard (shard 6 by default) and fits models on the seeded 10% training side.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.config import ModelConfig
from amity.jobs.features import MODEL, build_training_examples
from amity.jobs.graph import run_mining
from amity.jobs.ranking import TARGETS
from amity.operators import metrics, models, profiles
from amity.operators.vectors import WIDE_FEATURES
from amity.plans import recommend, training
from amity.sources import store, tables


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.split_examples(build_training_examples(spark, data_dir), MODEL)


def _workspace(spark: SparkSession, name: str) -> training.TrainingOutput:
    return training.TrainingOutput(store.new_workspace(spark, name))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("person1", "person2", "label", "split")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.validation_scores("random_forest", _split(spark, data_dir),
                                      _workspace(spark, "random_forest"), MODEL)


def boosted_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.validation_scores("boosted_trees", _split(spark, data_dir),
                                      _workspace(spark, "boosted_trees"), MODEL)


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = training.validation_scores("logistic", _split(spark, data_dir),
                                        _workspace(spark, "logistic"), MODEL)
    return scored.withColumn("vote", (F.col("score") >= 0.5).cast("double"))


def blended_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.blended_validation_scores(_split(spark, data_dir), _workspace(spark, "blend"), MODEL)


def model_comparison_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation ROC area of every scorer and of the raw common-friend count, on one split."""
    split = store.store_table(_split(spark, data_dir), store.new_workspace(spark, "split") + "/split")
    out = _workspace(spark, "model_comparison")
    keep = ["person1", "person2", "label"]
    forest = training.validation_scores("random_forest", split, out, MODEL)
    boosted = training.validation_scores("boosted_trees", split, out, MODEL)
    logistic = training.validation_scores("logistic", split, out, MODEL)
    blend = models.blend_scores(forest, logistic).select(*keep, "score")
    count = split.where(F.col("split") == "validation").select(
        *keep, F.col("compact")[0].alias("score"))
    rows = None
    for name, scored in (("random_forest", forest), ("boosted_trees", boosted),
                         ("logistic", logistic), ("blend", blend), ("common_friends", count)):
        auc = metrics.area_under_roc(scored)
        sizes = scored.agg(F.count(F.lit(1)).alias("pairs"),
                           F.count_if(F.col("label") == 1.0).cast("bigint").alias("positives"))
        row = _one_row(name, auc, sizes)
        rows = row if rows is None else rows.unionByName(row)
    return rows


def _one_row(name: str, auc: DataFrame, sizes: DataFrame) -> DataFrame:
    # Both inputs are one-row aggregates; they are joined on a constant key.
    a = auc.withColumn("_k", F.lit(1))
    s = sizes.withColumn("_k", F.lit(1))
    return a.join(F.broadcast(s), "_k").select(F.lit(name).alias("model"), "auc", "pairs", "positives")


def validation_score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """The configured scorer's validation scores per label in equal-width bins over [0, 1].

    Each row also carries the best-F2 threshold of the same scores and whether
    the bin lies wholly ``above``, wholly ``below`` or ``across`` it, which
    shows how many friend and non-friend pairs the cut separates.  The scores
    are written once, so the model scores the validation side a single time.
    """
    out = _workspace(spark, "validation_score_histogram")
    scored = training.scorer_validation(_split(spark, data_dir), out, MODEL)
    scored = store.store_table(scored.select("person1", "person2", "label", "score"),
                               f"{out.work}/validation_scores")
    best = metrics.best_threshold(metrics.threshold_curve(scored)).select("threshold")
    hist = metrics.score_histogram(scored, bins).withColumn("_k", F.lit(1))
    # The best threshold is a single row; it is joined on a constant key.
    joined = hist.join(F.broadcast(best.withColumn("_k", F.lit(1))), "_k", "left")
    t = F.col("threshold")
    side = (F.when(t.isNull() | F.col("bin").isNull(), F.lit(None))
            .when(F.col("lower") >= t, F.lit("above"))
            .when(F.col("upper") <= t, F.lit("below"))
            .otherwise(F.lit("across")))
    return joined.select("label", "bin", "lower", "upper", "pairs", "share",
                         t.alias("f2_threshold"), side.alias("side"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    model = training.fit_and_save("random_forest", split.where(F.col("split") == "train"),
                                  _workspace(spark, "forest_importance"), MODEL)
    rows = models.feature_importance(model, WIDE_FEATURES)
    return spark.createDataFrame(rows, "index int, feature string, importance double")


def train_link_model(spark: SparkSession, data_dir: str, cfg: ModelConfig = MODEL) -> DataFrame:
    """Whole training job; returns the stored metrics report of the scorer."""
    examples = build_training_examples(spark, data_dir, cfg)
    return training.train_link_model(spark, examples, _workspace(spark, "train_link_model"), cfg)


def _scored_targets(spark: SparkSession, data_dir: str, tune_scorer: str, serve_scorer: str,
                    name: str) -> tuple[DataFrame, float | None, training.TrainingOutput]:
    """Mine, train, tune on ``tune_scorer``, score all open target pairs with ``serve_scorer``.

    Returns the stored scores, the tuned threshold and the job's workspace.
    """
    mined = run_mining(spark, data_dir)
    out = _workspace(spark, name)
    examples = training.build_training_examples(
        spark, mined.pair_counts, mined.clean, tables.profiles(spark, data_dir), out, MODEL)
    report = training.train_link_model(spark, examples, out, replace(MODEL, scorer=tune_scorer))
    threshold = training.tuned_threshold(spark, out, report)
    names = ["random_forest", "logistic"] if serve_scorer == "blend" else [serve_scorer]
    if serve_scorer != tune_scorer and tune_scorer != "blend":
        for scorer in names:
            training.fit_and_save(scorer, models.split_examples(examples, MODEL)
                                  .where(F.col("split") == "train"), out, MODEL)
    fitted = {scorer: training.load_model(scorer, out) for scorer in names}
    cands = store.read_pair_counts(spark, mined.pair_counts)
    clean = spark.read.parquet(mined.clean)
    open_pairs = recommend.open_target_pairs(cands, clean, TARGETS)
    clean_prof = profiles.clean_profiles(tables.profiles(spark, data_dir))
    scored = recommend.score_open_pairs(recommend.target_examples(open_pairs, clean_prof),
                                        serve_scorer, fitted)
    return store.store_table(scored, f"{out.work}/target_scores"), threshold, out


def _serve(spark: SparkSession, data_dir: str, tune_scorer: str, serve_scorer: str) -> DataFrame:
    """Score all open target pairs, cut at the tuned threshold (nothing, if there is none), rank and export."""
    scored, threshold, out = _scored_targets(spark, data_dir, tune_scorer, serve_scorer,
                                             "recommend_friends")
    recs = store.store_table(recommend.rank_scored(scored, float("-inf") if threshold is None else threshold, TARGETS),
                             f"{out.work}/recommendations")
    recommend.export_recommendations(spark, recs, f"{out.work}/lines")
    return recs


def score_all_target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest scores of every open target pair across all shards, from the saved model."""
    mined = run_mining(spark, data_dir)
    out = _workspace(spark, "score_all_target_candidates")
    examples = training.build_training_examples(
        spark, mined.pair_counts, mined.clean, tables.profiles(spark, data_dir), out, MODEL)
    train = models.split_examples(examples, MODEL).where(F.col("split") == "train")
    training.fit_and_save("random_forest", train, out, MODEL)
    forest = training.load_model("random_forest", out)
    cands = store.read_pair_counts(spark, mined.pair_counts)
    open_pairs = recommend.open_target_pairs(cands, spark.read.parquet(mined.clean), TARGETS)
    clean_prof = profiles.clean_profiles(tables.profiles(spark, data_dir))
    return recommend.score_open_pairs(recommend.target_examples(open_pairs, clean_prof),
                                      "random_forest", {"random_forest": forest})


def recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _serve(spark, data_dir, MODEL.scorer, MODEL.scorer)


def recommend_friends_reference_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold tuned on blended validation scores, served with forest scores."""
    return _serve(spark, data_dir, "blend", "random_forest")


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = recommend_friends(spark, data_dir)
    return metrics.ndcg_at_k(recs, tables.held_out_links(spark, data_dir), TARGETS.k)


def ndcg_by_threshold(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """NDCG@100 of the model's lists for a sweep of score cuts and the tuned best-F2 cut.

    The sweep is 0, 1/steps, ..., (steps-1)/steps plus the tuned threshold
    (``tuned`` is true on its row).  The open target pairs are scored and ranked
    once without a cut; each threshold only trims the lists' tails.
    """
    scored, threshold, _ = _scored_targets(spark, data_dir, MODEL.scorer, MODEL.scorer,
                                           "ndcg_by_threshold")
    sweep = [i / steps for i in range(steps)] + ([threshold] if threshold is not None else [])
    uncut = recommend.rank_scored(scored, float("-inf"), TARGETS)
    result = metrics.ndcg_by_threshold(uncut, tables.held_out_links(spark, data_dir), sweep, TARGETS.k)
    tuned = F.lit(False) if threshold is None else F.col("threshold") == F.lit(float(threshold))
    return result.withColumn("tuned", tuned)
