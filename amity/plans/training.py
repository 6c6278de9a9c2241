"""Training job: labelled examples of the training shards, split, fit, evaluate, pick threshold.

Training reads only the chosen shards of the candidate table (partition
pruning), labels them against the known friendships of those shards, attaches
both users' profiles, and stores the examples.  The model is fitted on the
seeded training side, evaluated on the validation side with exact curves, and
the best-F2 threshold is stored next to the saved model.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.config import MiningConfig, ModelConfig
from amity.functions import shard_of
from amity.operators import graph, metrics, models, profiles
from amity.operators.vectors import COMPACT_FEATURES, WIDE_FEATURES, feature_array
from amity.sources import store


class NothingToLearn(ValueError):
    """The data hold no examples to train on."""


@dataclass(frozen=True)
class TrainingOutput:
    work: str

    @property
    def examples(self) -> str:
        return f"{self.work}/examples"

    @property
    def report(self) -> str:
        return f"{self.work}/metrics_report"

    @property
    def threshold(self) -> str:
        return f"{self.work}/threshold"

    def model(self, name: str) -> str:
        return f"{self.work}/models/{name}"


def example_rows(cands: DataFrame, clean: DataFrame, clean_profiles: DataFrame,
                 shards: list[int] | None, mining: MiningConfig = MiningConfig()) -> DataFrame:
    """Candidates with label, the 33 wide and the 13 compact features."""
    positives = graph.candidate_friendships(clean)
    if shards:
        positives = positives.where(shard_of(F.col("person1"), mining.shards).isin(list(shards)))
    labelled = graph.label_pairs(cands, positives)
    feats = profiles.pair_features(profiles.attach_profiles(labelled, clean_profiles))
    return feats.select(
        "person1", "person2", "label",
        feature_array(WIDE_FEATURES).alias("wide"),
        feature_array(COMPACT_FEATURES).alias("compact"),
    )


def symmetric_example_rows(cands: DataFrame, clean: DataFrame, clean_profiles: DataFrame) -> DataFrame:
    """As :func:`example_rows`, labelled 1 when either user lists the other; ``directed_label`` has the usual label."""
    directed = graph.label_pairs(cands, graph.candidate_friendships(clean)).withColumnRenamed("label", "directed_label")
    labelled = graph.label_pairs(directed, graph.positive_pairs_symmetric(clean))
    feats = profiles.pair_features(profiles.attach_profiles(labelled, clean_profiles))
    return feats.select("person1", "person2", "label", "directed_label",
                        feature_array(WIDE_FEATURES).alias("wide"), feature_array(COMPACT_FEATURES).alias("compact"))


def build_training_examples(spark: SparkSession, pair_counts: str, clean_lists: str,
                            profile_rows: DataFrame, out: TrainingOutput,
                            cfg: ModelConfig = ModelConfig(),
                            mining: MiningConfig = MiningConfig()) -> DataFrame:
    """Write the labelled examples of the training shards and return them read back."""
    shards = list(cfg.train_shards)
    cands = store.read_pair_counts(spark, pair_counts, shards or None)
    clean = spark.read.parquet(clean_lists)
    rows = example_rows(cands, clean, profiles.clean_profiles(profile_rows), shards, mining)
    return store.store_table(rows, out.examples)


def stable_layout(train: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Training rows laid out by the data alone: hashed on the pair key, sorted within partitions.

    Tree bootstraps and split sampling draw per partition, so a fit is only
    reproducible when every job hands the estimator the same partitions.  The
    partition count follows from the row count, not from the session's
    shuffle settings, and an explicit count is never coalesced by AQE.
    """
    rows = train.count()
    if rows == 0:
        raise NothingToLearn("no training examples: the graph has too few candidate pairs, or the seeded split left this side empty")
    parts = math.ceil(rows / cfg.fit_rows_per_partition)
    return train.repartition(parts, "person1", "person2").sortWithinPartitions("person1", "person2")


def fit(name: str, train: DataFrame, cfg: ModelConfig):
    train = stable_layout(train, cfg)
    if name == "random_forest":
        return models.train_random_forest(train, cfg)
    if name == "boosted_trees":
        return models.train_boosted_trees(train, cfg)
    if name == "logistic":
        return models.train_logistic(train, cfg)
    raise ValueError(f"unknown model {name}")


def score(name: str, model, rows: DataFrame, keep: list[str]) -> DataFrame:
    if name == "random_forest":
        return models.score_with_forest(rows, model, keep)
    if name == "boosted_trees":
        return models.score_with_boosted(rows, model, keep)
    return models.score_with_logistic(rows, model, keep)


def fit_and_save(name: str, train: DataFrame, out: TrainingOutput, cfg: ModelConfig):
    """Fit, save, and return the model loaded back from storage.

    The loaded model carries no training summary, so scoring tasks ship only
    the model itself.
    """
    fit(name, train, cfg).write().overwrite().save(out.model(name))
    return load_model(name, out)


def validation_scores(name: str, split: DataFrame, out: TrainingOutput,
                      cfg: ModelConfig) -> DataFrame:
    """Fit ``name`` on the training side (saved to the workspace); score the validation side."""
    train = split.where(F.col("split") == "train")
    model = fit_and_save(name, train, out, cfg)
    val = split.where(F.col("split") == "validation")
    return score(name, model, val, ["person1", "person2", "label"])


def blended_validation_scores(split: DataFrame, out: TrainingOutput, cfg: ModelConfig) -> DataFrame:
    forest = validation_scores("random_forest", split, out, cfg)
    logistic = validation_scores("logistic", split, out, cfg)
    if cfg.scorer == "vote_blend":
        logistic = models.logistic_vote(logistic)
    return models.blend_scores(forest, logistic)


def scorer_validation(split: DataFrame, out: TrainingOutput, cfg: ModelConfig) -> DataFrame:
    if cfg.scorer in ("blend", "vote_blend"):
        return blended_validation_scores(split, out, cfg)
    return validation_scores(cfg.scorer, split, out, cfg)


def train_link_model(spark: SparkSession, examples: DataFrame, out: TrainingOutput,
                     cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Split, fit the scorer, store its validation metrics and best-F2 threshold.

    Returns the stored metrics report (auc, precision, recall, f1, f2).
    """
    split = models.split_examples(examples, cfg)
    scored = store.store_table(scorer_validation(split, out, cfg), f"{out.work}/validation_scores")
    curve, auc = metrics.curve_and_auc(scored, beta=cfg.beta)
    report = metrics.metrics_report(curve, auc)
    stored = store.store_table(report.coalesce(1), out.report)
    store.store_table(
        stored.where(F.col("metric") == "f2").select("threshold").coalesce(1), out.threshold
    )
    return stored


def load_model(name: str, out: TrainingOutput):
    return models.MODEL_CLASSES[name].load(out.model(name))


def scorer_parts(scorer: str) -> list[str]:
    """The fitted models that a scorer needs."""
    return ["random_forest", "logistic"] if scorer in ("blend", "vote_blend") else [scorer]


def validation_has_friends(report: DataFrame) -> bool:
    """Whether the validation side held a friendship; without one no threshold means anything."""
    return not report.where("metric = 'recall' and value is not null").isEmpty()


def stored_threshold(spark: SparkSession, out: TrainingOutput) -> float | None:
    """The chosen F2 threshold (one number), or None when validation had no positive."""
    row = spark.read.parquet(out.threshold).first()
    return None if row is None or row["threshold"] is None else float(row["threshold"])


def tuned_threshold(spark: SparkSession, out: TrainingOutput, report: DataFrame) -> float | None:
    """The threshold to cut recommendations at; None, with a warning, when no validation friendship could tune it."""
    if validation_has_friends(report):
        return stored_threshold(spark, out)
    logging.getLogger(__name__).warning("no friendship on the validation side: recommendations are not cut by score")
    return None
