"""Profile and feature queries over ``friend_lists`` and ``profiles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.config import ModelConfig
from amity.jobs.graph import candidates, labelled_candidates, run_mining, stored_lists
from amity.operators import profiles
from amity.operators.vectors import COMPACT_FEATURES, WIDE_FEATURES, feature_array
from amity.jobs.sql_parts import FEATURES, GRAPH, PROFILE_FEATURE_LIST, PROFILES, with_ctes
from amity.plans import training
from amity.schemas import PROFILE_ATTRIBUTES
from amity.sources import store, tables

MODEL = ModelConfig()


def clean_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.clean_profiles(tables.profiles(spark, data_dir))


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_profile_rows(spark, data_dir)


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_conflicts(tables.profiles(spark, data_dir))


def pair_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = candidates(spark, data_dir).select("person1", "person2")
    return profiles.pair_features(profiles.attach_profiles(pairs, clean_profile_rows(spark, data_dir)))


def _labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.pair_features(profiles.attach_profiles(labelled_candidates(spark, data_dir), clean_profile_rows(spark, data_dir)))


def wide_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _labelled_features(spark, data_dir)
    return feats.select("person1", "person2", "label", feature_array(WIDE_FEATURES).alias("features"))


def compact_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _labelled_features(spark, data_dir)
    return feats.select("person1", "person2", "label", feature_array(COMPACT_FEATURES).alias("features"))


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each feature per label, with the number of candidates of that label."""
    feats = _labelled_features(spark, data_dir)
    names = ["common_friends"] + profiles.PROFILE_FEATURES
    per_label = feats.groupBy("label").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.avg(F.col(n).cast("double")).alias(n) for n in names],
    )
    return per_label.select("label", "pairs", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).alias("mean")) for n in names
    ]))).select("label", "feature", "pairs", "mean")


def missing_profile_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and positives by how many of the two users lack a clean profile (0, 1, 2)."""
    labelled = labelled_candidates(spark, data_dir).select("person1", "person2", "label")
    with_prof = profiles.attach_profiles(labelled, clean_profile_rows(spark, data_dir))
    missing = (2 - F.col("profiled1").cast("int") - F.col("profiled2").cast("int")).alias("missing")
    counts = with_prof.groupBy(missing).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("label") == 1.0).cast("bigint").alias("positives"),
    )
    all_values = spark.range(3).select(F.col("id").cast("int").alias("missing"))
    return all_values.join(F.broadcast(counts), "missing", "left").select(
        "missing",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
    )


def build_training_examples(spark: SparkSession, data_dir: str, cfg: ModelConfig = MODEL) -> DataFrame:
    """Whole training-data job: mine, then store the examples of the training shards."""
    mined = run_mining(spark, data_dir)
    out = training.TrainingOutput(store.new_workspace(spark, "training_examples"))
    return training.build_training_examples(
        spark, mined.pair_counts, mined.clean, tables.profiles(spark, data_dir), out, cfg)


def training_examples_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples of the training shard written as space-separated text and read back."""
    work = store.new_workspace(spark, "training_examples_text")
    shards = list(MODEL.train_shards)
    clean = stored_lists(spark, data_dir)
    cands = candidates(spark, data_dir, clean=clean).where(F.col("shard").isin(shards))
    rows = training.example_rows(cands, clean,
                                 clean_profile_rows(spark, data_dir), shards)
    store.write_examples_text(rows.select("label", F.col("wide").alias("features")), f"{work}/text")
    return store.read_examples_text(spark, f"{work}/text", 1 + len(WIDE_FEATURES))


# -- reference SQL (DuckDB) of what the profile and feature queries return ----

CLEAN_PROFILES_SQL = with_ctes(PROFILES) + "SELECT * FROM clean_profiles"

PROFILE_CONFLICTS_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM profiles),
per_user AS (
  SELECT user_id, count(*)::BIGINT AS rows,
""" + ",\n".join(
    f"         count(DISTINCT coalesce({a}::VARCHAR, 'null')) AS n_{a}" for a in sorted(PROFILE_ATTRIBUTES)
) + """
  FROM distinct_rows GROUP BY user_id)
SELECT user_id, rows, list_filter([""" + ", ".join(
    f"CASE WHEN n_{a} > 1 THEN '{a}' END" for a in sorted(PROFILE_ATTRIBUTES)
) + """], lambda x: x IS NOT NULL) AS differing
FROM per_user WHERE rows > 1
"""

PAIR_PROFILE_FEATURES_SQL = with_ctes(GRAPH, PROFILES, FEATURES) + f"""
SELECT person1, person2, {PROFILE_FEATURE_LIST} FROM pair_features
"""

WIDE_FEATURE_VECTORS_SQL = with_ctes(GRAPH, PROFILES, FEATURES) + f"""
SELECT person1, person2, label,
       list_concat(list_transform(slot_counts, lambda x: x::DOUBLE), [common_friends::DOUBLE, {PROFILE_FEATURE_LIST}]) AS features
FROM pair_features
"""

COMPACT_FEATURE_VECTORS_SQL = with_ctes(GRAPH, PROFILES, FEATURES) + f"""
SELECT person1, person2, label, [common_friends::DOUBLE, {PROFILE_FEATURE_LIST}] AS features
FROM pair_features
"""

FEATURE_MEANS_BY_LABEL_SQL = with_ctes(GRAPH, PROFILES, FEATURES) + """
, long AS (
  UNPIVOT (SELECT label, common_friends::DOUBLE AS common_friends, """ + PROFILE_FEATURE_LIST + """ FROM pair_features)
  ON common_friends, """ + PROFILE_FEATURE_LIST + """ INTO NAME feature VALUE v)
SELECT label, feature, count(*)::BIGINT AS pairs, avg(v) AS mean FROM long GROUP BY label, feature
"""

MISSING_PROFILE_PAIRS_SQL = with_ctes(GRAPH, PROFILES, FEATURES) + """
, counted AS (
  SELECT (2 - profiled1::INTEGER - profiled2::INTEGER) AS missing, count(*) AS candidates,
         count(*) FILTER (WHERE label = 1.0) AS positives
  FROM pair_attrs GROUP BY 1)
SELECT m.range::INTEGER AS missing, coalesce(c.candidates, 0)::BIGINT AS candidates,
       coalesce(c.positives, 0)::BIGINT AS positives
FROM range(3) m LEFT JOIN counted c ON c.missing = m.range
"""

BUILD_TRAINING_EXAMPLES_SQL = with_ctes(GRAPH, PROFILES, FEATURES) + f"""
SELECT person1, person2, label,
       list_concat(list_transform(slot_counts, lambda x: x::DOUBLE), [common_friends::DOUBLE, {PROFILE_FEATURE_LIST}]) AS wide,
       [common_friends::DOUBLE, {PROFILE_FEATURE_LIST}] AS compact
FROM pair_features WHERE person1 % 107 IN (6)
"""

TRAINING_EXAMPLES_TEXT_SQL = with_ctes(GRAPH, PROFILES, FEATURES) + f"""
SELECT label,
       list_concat(list_transform(slot_counts, lambda x: x::DOUBLE), [common_friends::DOUBLE, {PROFILE_FEATURE_LIST}]) AS features
FROM pair_features WHERE person1 % 107 IN (6)
"""
