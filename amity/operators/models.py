"""Model operators: reproducible split, training, scoring and blending.

Both tree models are regressors on the 0/1 friendship label, so boosted scores
may leave [0, 1]; nothing downstream treats a score as a probability.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.config import ModelConfig
from amity.operators.vectors import COMPACT_FEATURES, WIDE_FEATURES, to_vector

_DEFAULT = ModelConfig()
_BUCKETS = 1_000_000


def split_examples(examples: DataFrame, cfg: ModelConfig = _DEFAULT) -> DataFrame:
    """Adds ``split`` = 'train' for about ``train_fraction`` of pairs, else 'validation'.

    The side is a hash of the seed and the pair key, so it never depends on
    partitioning, row order or reruns.
    """
    u = F.pmod(F.xxhash64(F.lit(cfg.seed), "person1", "person2"), F.lit(_BUCKETS)) / _BUCKETS
    return examples.withColumn(
        "split", F.when(u < cfg.train_fraction, F.lit("train")).otherwise(F.lit("validation"))
    )


def train_random_forest(train: DataFrame, cfg: ModelConfig = _DEFAULT,
                        features: str = "wide") -> RandomForestRegressionModel:
    data = to_vector(train, features, WIDE_FEATURES)
    return RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=cfg.forest_trees,
        maxDepth=cfg.forest_depth, maxBins=cfg.max_bins, impurity="variance",
        featureSubsetStrategy="auto", seed=cfg.seed,
    ).fit(data)


def train_boosted_trees(train: DataFrame, cfg: ModelConfig = _DEFAULT,
                        features: str = "compact") -> GBTRegressionModel:
    data = to_vector(train, features, COMPACT_FEATURES)
    return GBTRegressor(
        featuresCol="features", labelCol="label", maxIter=cfg.boost_rounds,
        maxDepth=cfg.boost_depth, maxBins=cfg.max_bins, lossType="squared",
        stepSize=cfg.boost_step, seed=cfg.seed,
    ).fit(data)


def train_logistic(train: DataFrame, cfg: ModelConfig = _DEFAULT,
                   features: str = "wide") -> LogisticRegressionModel:
    data = to_vector(train, features, WIDE_FEATURES)
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=cfg.logistic_iterations,
        regParam=cfg.logistic_penalty, fitIntercept=True,
    ).fit(data)


def score_pairs(examples: DataFrame, model, features: str, layout: list[str],
                keep: list[str]) -> DataFrame:
    """Apply a fitted model; ``score`` is the regression value or the probability of 1."""
    data = to_vector(examples.select(*keep, features), features, layout)
    out = model.transform(data)
    if isinstance(model, LogisticRegressionModel):
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.col("prediction")
    return out.select(*keep, score.cast("double").alias("score"))


def scores_side_by_side(examples: DataFrame, fitted: dict) -> DataFrame:
    """``examples`` with one score column for every fitted model, named as in ``fitted``, from a single pass."""
    for name, model in fitted.items():
        features, layout = ("compact", COMPACT_FEATURES) if name == "boosted_trees" else ("wide", WIDE_FEATURES)
        score = vector_to_array(F.col("probability"))[1] if name == "logistic" else F.col("prediction")
        examples = model.transform(to_vector(examples, features, layout)).select(*examples.columns, score.cast("double").alias(name))
    return examples


def score_with_forest(examples: DataFrame, model, keep: list[str]) -> DataFrame:
    return score_pairs(examples, model, "wide", WIDE_FEATURES, keep)


def score_with_boosted(examples: DataFrame, model, keep: list[str]) -> DataFrame:
    return score_pairs(examples, model, "compact", COMPACT_FEATURES, keep)


def score_with_logistic(examples: DataFrame, model, keep: list[str]) -> DataFrame:
    return score_pairs(examples, model, "wide", WIDE_FEATURES, keep)


def logistic_vote(scored: DataFrame) -> DataFrame:
    """The logistic model's 0/1 decision as score, in place of its probability."""
    return scored.withColumn("score", (F.col("score") >= 0.5).cast("double"))


def blend_scores(forest: DataFrame, logistic: DataFrame) -> DataFrame:
    """Unweighted mean of the forest score and the logistic score per pair."""
    f = forest.select("person1", "person2", "label", F.col("score").alias("forest"))
    lg = logistic.select("person1", "person2", F.col("score").alias("logistic"))
    return f.join(lg, ["person1", "person2"], "inner").withColumn(
        "score", (F.col("forest") + F.col("logistic")) / 2.0
    )


def feature_importance(model, layout: list[str] = WIDE_FEATURES) -> list[tuple[int, str, float]]:
    """Normalised importances of a fitted tree ensemble, one entry per feature."""
    imp = model.featureImportances.toArray()
    return [(i, name, float(imp[i]) if i < len(imp) else 0.0) for i, name in enumerate(layout)]


MODEL_CLASSES = {
    "random_forest": RandomForestRegressionModel,
    "boosted_trees": GBTRegressionModel,
    "logistic": LogisticRegressionModel,
}
