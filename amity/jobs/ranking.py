"""Model-free recommendation queries: score = number of common friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.config import TargetConfig
from amity.jobs.graph import candidates, labelled_candidates, marked_candidates, stored_lists
from amity.operators import graph, metrics, ranking
from amity.jobs.sql_parts import CURVE, GRAPH, with_ctes
from amity.plans import recommend
from amity.sources import store

TARGETS = TargetConfig()


def target_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.filter_target_pairs(candidates(spark, data_dir, TARGETS), TARGETS)


def non_friend_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = stored_lists(spark, data_dir)
    return recommend.open_target_pairs(marked_candidates(spark, data_dir, TARGETS, clean), clean)


def directed_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.direct_pairs(non_friend_target_pairs(spark, data_dir), "common_friends")


def common_friend_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_candidates(spark, data_dir)
    return metrics.threshold_curve(labelled.withColumn("score", F.col("common_friends").cast("double")))


def threshold_filtered_candidates(spark: SparkSession, data_dir: str,
                                  threshold: float | None = None) -> DataFrame:
    """Directed target rows at or above the threshold (default: best F2 of the count score)."""
    directed = directed_candidate_scores(spark, data_dir)
    if threshold is None:
        best = metrics.best_threshold(common_friend_curve(spark, data_dir))
        return ranking.filter_by_threshold(directed, best, TARGETS)
    return ranking.filter_by_threshold(directed, threshold, TARGETS)


def top_candidates_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_k_per_user(threshold_filtered_candidates(spark, data_dir), TARGETS.k)


def recommendation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.format_recommendations(top_candidates_per_user(spark, data_dir))


def recommend_by_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target user's 100 best open candidates by common friends.

    Ranked rows are stored in a fresh folder, then written as gzip text lines
    ordered by user; the stored rows are returned.
    """
    work = store.new_workspace(spark, "recommend_by_common_friends")
    clean = stored_lists(spark, data_dir)
    recs = recommend.recommend_by_common_friends(marked_candidates(spark, data_dir, TARGETS, clean), clean, TARGETS)
    stored = store.store_table(recs, f"{work}/recommendations")
    recommend.export_recommendations(spark, stored, f"{work}/lines")
    return stored


def recommend_by_common_friends_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = stored_lists(spark, data_dir)
    return recommend.recommend_by_common_friends_symmetric(candidates(spark, data_dir, TARGETS, clean), clean, TARGETS)


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gzip lines of the thresholded top lists, read back from the committed export."""
    work = store.new_workspace(spark, "export_recommendations")
    recs = store.store_table(top_candidates_per_user(spark, data_dir), f"{work}/recommendations")
    return recommend.export_recommendations(spark, recs, f"{work}/lines")


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per core target user: candidates, open candidates and recommendations."""
    clean = stored_lists(spark, data_dir)
    work = store.new_workspace(spark, "recommendation_coverage")
    cands = store.store_table(marked_candidates(spark, data_dir, clean=clean), f"{work}/candidates")
    open_pairs = recommend.open_target_pairs(cands, clean, TARGETS)
    curve = metrics.threshold_curve(cands.withColumn("score", F.col("common_friends").cast("double")))
    directed = ranking.direct_pairs(open_pairs, "common_friends")
    top = ranking.top_k_per_user(ranking.filter_by_threshold(directed, metrics.best_threshold(curve), TARGETS), TARGETS.k)

    def per_user(pairs: DataFrame, name: str) -> DataFrame:
        ends = pairs.select(F.inline(F.array(
            F.struct(F.col("person1").alias("user_id")), F.struct(F.col("person2").alias("user_id")))))
        return ends.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    users = graph.core_users(clean).where(F.pmod("user_id", F.lit(TARGETS.modulus)) == TARGETS.remainder)
    recs = top.groupBy("user_id").agg(F.count(F.lit(1)).alias("recommended"))
    out = (users.join(per_user(ranking.filter_target_pairs(cands, TARGETS), "candidates"), "user_id", "left")
           .join(per_user(open_pairs, "open"), "user_id", "left")
           .join(recs, "user_id", "left"))
    return out.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("candidates", "open", "recommended")])


# -- reference SQL (DuckDB) of what the ranking queries return ----------------

_THRESHOLDED = with_ctes(GRAPH, CURVE) + """
, cut AS (
  SELECT d.* FROM directed d, best b WHERE d.user_id % 11 = 7 AND d.score >= b.threshold),
top AS (
  SELECT user_id, candidate_id, score, rank FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id))::INTEGER AS rank
    FROM cut) WHERE rank <= 100)
"""

TARGET_CANDIDATE_PAIRS_SQL = with_ctes(GRAPH) + "SELECT * FROM target_pairs"

NON_FRIEND_TARGET_PAIRS_SQL = with_ctes(GRAPH) + "SELECT * FROM open_pairs"

DIRECTED_CANDIDATE_SCORES_SQL = with_ctes(GRAPH) + "SELECT * FROM directed"

THRESHOLD_FILTERED_CANDIDATES_SQL = _THRESHOLDED + "SELECT * FROM cut"

TOP_CANDIDATES_PER_USER_SQL = _THRESHOLDED + "SELECT * FROM top"

RECOMMENDATION_LINES_SQL = _THRESHOLDED + """
SELECT user_id, user_id::VARCHAR || chr(9) || string_agg(candidate_id::VARCHAR, chr(9) ORDER BY rank) AS line
FROM top GROUP BY user_id ORDER BY user_id
"""

EXPORT_RECOMMENDATIONS_SQL = _THRESHOLDED + """
SELECT user_id::VARCHAR || chr(9) || string_agg(candidate_id::VARCHAR, chr(9) ORDER BY rank) AS line
FROM top GROUP BY user_id
"""

RECOMMEND_BY_COMMON_FRIENDS_SQL = with_ctes(GRAPH) + "SELECT * FROM cf_recs"

RECOMMEND_BY_COMMON_FRIENDS_SYMMETRIC_SQL = with_ctes(GRAPH) + """
, sym_open AS (
  SELECT t.* FROM target_pairs t
  WHERE NOT EXISTS (SELECT 1 FROM clean_edges e WHERE e.user_id = t.person1 AND e.friend_id = t.person2)
    AND NOT EXISTS (SELECT 1 FROM clean_edges e WHERE e.user_id = t.person2 AND e.friend_id = t.person1)),
sym_directed AS (
  SELECT person1 AS user_id, person2 AS candidate_id, common_friends::DOUBLE AS score FROM sym_open WHERE person1 % 11 = 7
  UNION ALL
  SELECT person2, person1, common_friends::DOUBLE FROM sym_open WHERE person2 % 11 = 7)
SELECT user_id, candidate_id, score, rank FROM (
  SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id))::INTEGER AS rank
  FROM sym_directed) WHERE rank <= 100
"""

RECOMMENDATION_COVERAGE_SQL = _THRESHOLDED + """
, ends AS (SELECT person1 AS user_id FROM candidates UNION ALL SELECT person2 FROM candidates),
open_ends AS (SELECT person1 AS user_id FROM open_pairs UNION ALL SELECT person2 FROM open_pairs)
SELECT c.user_id,
       (SELECT count(*) FROM ends e WHERE e.user_id = c.user_id)::BIGINT AS candidates,
       (SELECT count(*) FROM open_ends e WHERE e.user_id = c.user_id)::BIGINT AS open,
       (SELECT count(*) FROM top t WHERE t.user_id = c.user_id)::BIGINT AS recommended
FROM core c WHERE c.user_id % 11 = 7
"""
