"""Graph and mining queries over a data folder holding ``friend_lists.parquet``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Queries
whose job writes tables (clean lists, hub groups, the sharded candidate table)
run that job in a fresh folder under the cluster's shared checkpoint folder and
return what is read back; the others are single declarative plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.config import MiningConfig, TargetConfig
from amity.functions import is_target
from amity.operators import graph, quality
from amity.plans import mining
from amity.jobs.sql_parts import GRAPH, with_ctes
from amity.sources import store, tables

MINING = MiningConfig()
ANY_MASK = MiningConfig(match_mask=False)


def clean_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.clean_friend_lists(tables.friend_lists(spark, data_dir))


def stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lists, stored since several steps read them and cleaning is costly."""
    return mining.cleaned_lists(spark, tables.friend_lists(spark, data_dir), store.new_workspace(spark, "clean_lists"))


def member_pairs(spark: SparkSession, data_dir: str, cfg: MiningConfig = MINING,
                 targets: TargetConfig | None = None, clean: DataFrame | None = None, labelled: bool = False) -> DataFrame:
    """Pairs of members of every kept hub group, laid out for counting; with ``targets`` only those with a target user."""
    wanted = (lambda user: is_target(user, targets.modulus, targets.remainder)) if targets else None
    return mining.member_pairs(spark, stored_lists(spark, data_dir) if clean is None else clean,
                               store.new_workspace(spark, "member_pairs"), cfg, wanted, labelled)


def candidates(spark: SparkSession, data_dir: str, targets: TargetConfig | None = None, clean: DataFrame | None = None) -> DataFrame:
    """All candidates, or with ``targets`` those with a target user."""
    return graph.filter_candidates(graph.common_friend_counts(member_pairs(spark, data_dir, targets=targets, clean=clean)))


def marked_candidates(spark: SparkSession, data_dir: str, targets: TargetConfig | None = None,
                      clean: DataFrame | None = None) -> DataFrame:
    """As :func:`candidates`, with ``label`` 1.0 for known friendships, else 0.0."""
    cands = graph.filter_candidates(graph.labelled_friend_counts(
        member_pairs(spark, data_dir, targets=targets, clean=clean, labelled=True)))
    return cands.select(*[c for c in cands.columns if c != "label"], "label")


def positives(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.positive_pairs(clean_lists(spark, data_dir))


def run_mining(spark: SparkSession, data_dir: str, cfg: MiningConfig = MINING) -> mining.MiningOutput:
    work = store.new_workspace(spark, "mining")
    return mining.mine_candidate_pairs(spark, tables.friend_lists(spark, data_dir), work, cfg)


# -- queries -----------------------------------------------------------------

def clean_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean adjacency: one row per core user, written as a table and read back."""
    out = mining.MiningOutput(store.new_workspace(spark, "clean_friend_lists"))
    return mining.store_clean_lists(spark, tables.friend_lists(spark, data_dir), out)


def core_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.core_users(clean_lists(spark, data_dir))


def degree_filtered_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.filter_by_degree(clean_lists(spark, data_dir), MINING)


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.explode_edges(clean_lists(spark, data_dir))


def edge_mask_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.assign_mask_slots(graph.explode_edges(clean_lists(spark, data_dir)), MINING)


def hub_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept hub groups, written as a reusable table and read back."""
    out = mining.MiningOutput(store.new_workspace(spark, "hub_groups"))
    clean = mining.store_clean_lists(spark, tables.friend_lists(spark, data_dir), out)
    groups = mining.store_hub_groups(spark, clean, out, MINING)
    return groups.select("hub_id", "mask", "slot", "size", "members")


def hub_groups_any_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = graph.member_edges(clean_lists(spark, data_dir), ANY_MASK)
    return graph.hub_groups(edges, ANY_MASK).select("hub_id", "size", "members")


def oversized_hub_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = graph.member_edges(clean_lists(spark, data_dir), MINING)
    return graph.oversized_hub_groups(edges, MINING).select("hub_id", "mask", "size", "pairs_avoided")


def hub_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = graph.member_edges(stored_lists(spark, data_dir), MINING)
    return graph.hub_member_pairs(graph.hub_groups(edges, MINING), spark.sparkContext.defaultParallelism)


def common_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.common_friend_counts(member_pairs(spark, data_dir))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates(spark, data_dir)


def candidate_pairs_any_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = member_pairs(spark, data_dir, ANY_MASK)
    return graph.common_neighbour_counts(pairs).where(F.col("common_friends") > ANY_MASK.more_than)


def mine_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole mining job; returns the sharded candidate table read back."""
    out = run_mining(spark, data_dir)
    return store.read_pair_counts(spark, out.pair_counts)


def pair_counts_shard(spark: SparkSession, data_dir: str, only: list[int] | None = None) -> DataFrame:
    """Candidates of the chosen shards (default shard 6), read by partition."""
    out = run_mining(spark, data_dir)
    return store.read_pair_counts(spark, out.pair_counts, [6] if only is None else only)


def mining_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_mining(spark, data_dir)
    return spark.read.parquet(out.summary)


def candidates_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_mining(spark, data_dir)
    return store.read_labelled_pair_counts(spark, out.pair_counts).groupBy("shard").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("label") == 1.0).cast("bigint").alias("positives"),
        F.avg(F.col("common_friends").cast("double")).alias("mean_common"),
    )


def common_friends_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slot, total common friends and candidates with a positive count there.

    The per-slot sums are one aggregate over the candidates; the 20 results are
    turned into rows afterwards, so every slot appears even when zero.
    """
    cands = candidates(spark, data_dir)
    sums = cands.agg(*[
        F.struct(
            F.coalesce(F.sum(F.col("slot_counts")[i]), F.lit(0)).cast("bigint").alias("total"),
            F.count_if(F.col("slot_counts")[i] > 0).cast("bigint").alias("pairs"),
        ).alias(f"s{i}")
        for i in range(MINING.slots)
    ])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col(f"s{i}.total").alias("total"),
                 F.col(f"s{i}.pairs").alias("pairs"))
        for i in range(MINING.slots)
    ])))


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return positives(spark, data_dir)


def positive_pairs_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.positive_pairs_symmetric(clean_lists(spark, data_dir))


def one_way_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.one_way_friendships(clean_lists(spark, data_dir))


def labelled_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return marked_candidates(spark, data_dir)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.degree_distribution(clean_lists(spark, data_dir), MINING)


def friend_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.friend_popularity(clean_lists(spark, data_dir))


def friend_list_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = tables.friend_lists(spark, data_dir)
    return quality.friend_list_quality_report(lists, graph.clean_friend_lists(lists), MINING)


# -- reference SQL (DuckDB) of what the graph queries return ------------------

CLEAN_FRIEND_LISTS_SQL = with_ctes(GRAPH) + """
SELECT l.user_id,
       CASE WHEN count(c.friend_id) = 0 THEN []::STRUCT(friend_id BIGINT, mask BIGINT)[]
            ELSE list(struct_pack(friend_id := c.friend_id, mask := c.mask) ORDER BY c.friend_id)
                 FILTER (WHERE c.friend_id IS NOT NULL) END AS friends
FROM lists l LEFT JOIN clean_edges c USING (user_id) GROUP BY l.user_id
"""

CORE_USERS_SQL = with_ctes(GRAPH) + "SELECT user_id FROM core"

DEGREE_FILTERED_LISTS_SQL = with_ctes(GRAPH) + """
SELECT d.user_id, d.degree,
       list(struct_pack(friend_id := c.friend_id, mask := c.mask) ORDER BY c.friend_id) AS friends
FROM degrees d JOIN clean_edges c USING (user_id)
WHERE d.degree BETWEEN 8 AND 1000 GROUP BY d.user_id, d.degree
"""

FRIEND_EDGES_SQL = with_ctes(GRAPH) + "SELECT user_id, friend_id, mask FROM clean_edges"

EDGE_MASK_SLOTS_SQL = with_ctes(GRAPH) + """
SELECT user_id, friend_id, mask,
       (CASE WHEN mask <= 0 THEN 0 ELSE least(floor(ln(mask)), 19) END)::INTEGER AS slot
FROM clean_edges
"""

HUB_GROUPS_SQL = with_ctes(GRAPH) + """
SELECT friend_id AS hub_id, mask, min(slot)::INTEGER AS slot, count(*)::BIGINT AS size,
       list(struct_pack(user_id := user_id, slot := slot) ORDER BY user_id) AS members
FROM kept_members GROUP BY friend_id, mask
"""

HUB_GROUPS_ANY_MASK_SQL = with_ctes(GRAPH) + """
SELECT friend_id AS hub_id, count(*)::BIGINT AS size, list(user_id ORDER BY user_id) AS members
FROM members GROUP BY friend_id HAVING count(*) BETWEEN 2 AND 2000
"""

OVERSIZED_HUB_GROUPS_SQL = with_ctes(GRAPH) + """
SELECT friend_id AS hub_id, mask, size, (size * (size - 1) // 2)::BIGINT AS pairs_avoided
FROM hub_sizes WHERE size > 2000
"""

HUB_MEMBER_PAIRS_SQL = with_ctes(GRAPH) + "SELECT hub_id, mask, person1, person2, slot FROM pair_rows"

COMMON_FRIEND_COUNTS_SQL = with_ctes(GRAPH) + "SELECT * FROM pair_counts"

CANDIDATE_PAIRS_SQL = with_ctes(GRAPH) + "SELECT * FROM candidates"

CANDIDATE_PAIRS_ANY_MASK_SQL = with_ctes(GRAPH) + """
, any_groups AS (SELECT friend_id FROM members GROUP BY 1 HAVING count(*) BETWEEN 2 AND 2000),
any_members AS (SELECT DISTINCT user_id, friend_id FROM members WHERE friend_id IN (SELECT friend_id FROM any_groups))
SELECT a.user_id AS person1, b.user_id AS person2, count(*)::BIGINT AS common_friends
FROM any_members a JOIN any_members b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING count(*) > 8
"""

MINE_CANDIDATE_PAIRS_SQL = CANDIDATE_PAIRS_SQL

PAIR_COUNTS_SHARD_SQL = with_ctes(GRAPH) + "SELECT * FROM candidates WHERE shard IN (6)"

CANDIDATES_PER_SHARD_SQL = with_ctes(GRAPH) + """
SELECT shard, count(*)::BIGINT AS candidates, count(*) FILTER (WHERE label = 1.0)::BIGINT AS positives,
       avg(common_friends::DOUBLE) AS mean_common
FROM labelled GROUP BY shard
"""

COMMON_FRIENDS_BY_SLOT_SQL = with_ctes(GRAPH) + """
, slots AS (SELECT range::INTEGER AS slot FROM range(20))
SELECT s.slot,
       coalesce((SELECT sum(c.slot_counts[s.slot + 1]) FROM candidates c), 0)::BIGINT AS total,
       (SELECT count(*) FROM candidates c WHERE c.slot_counts[s.slot + 1] > 0)::BIGINT AS pairs
FROM slots s
"""

MINING_SUMMARY_SQL = with_ctes(GRAPH) + """
SELECT 'core_users' AS stage, (SELECT count(*) FROM core)::BIGINT AS n
UNION ALL SELECT 'dropped_by_degree', (SELECT count(*) FROM degrees WHERE degree NOT BETWEEN 8 AND 1000)
UNION ALL SELECT 'hub_groups', (SELECT count(*) FROM hub_sizes WHERE size BETWEEN 2 AND 2000)
UNION ALL SELECT 'oversized_groups', (SELECT count(*) FROM hub_sizes WHERE size > 2000)
UNION ALL SELECT 'pair_rows', (SELECT count(*) FROM pair_rows)
UNION ALL SELECT 'distinct_pairs', (SELECT count(*) FROM pair_counts)
UNION ALL SELECT 'candidates', (SELECT count(*) FROM candidates)
UNION ALL SELECT 'positives', (SELECT count(*) FROM positives)
UNION ALL SELECT 'labelled_positive', (SELECT count(*) FROM labelled WHERE label = 1.0)
"""

POSITIVE_PAIRS_SQL = with_ctes(GRAPH) + "SELECT * FROM positives"

POSITIVE_PAIRS_SYMMETRIC_SQL = with_ctes(GRAPH) + """
SELECT DISTINCT least(user_id, friend_id) AS person1, greatest(user_id, friend_id) AS person2,
       1.0::DOUBLE AS label
FROM clean_edges WHERE user_id IN (SELECT user_id FROM core) AND friend_id IN (SELECT user_id FROM core)
"""

ONE_WAY_FRIENDSHIPS_SQL = with_ctes(GRAPH) + """
SELECT e.user_id, e.friend_id, e.user_id < e.friend_id AS listed_by_smaller
FROM clean_edges e
WHERE e.friend_id IN (SELECT user_id FROM core)
  AND NOT EXISTS (SELECT 1 FROM clean_edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
"""

LABELLED_CANDIDATES_SQL = with_ctes(GRAPH) + "SELECT * FROM labelled"

DEGREE_DISTRIBUTION_SQL = with_ctes(GRAPH) + """
SELECT degree, count(*)::BIGINT AS users, degree BETWEEN 8 AND 1000 AS in_mining
FROM degrees GROUP BY degree
"""

FRIEND_POPULARITY_SQL = with_ctes(GRAPH) + """
SELECT friend_id, count(*)::BIGINT AS listed_by, count(DISTINCT mask)::BIGINT AS masks,
       friend_id IN (SELECT user_id FROM core) AS is_core,
       count(*)::DOUBLE / (SELECT count(*) FROM core) AS share
FROM clean_edges GROUP BY friend_id
"""

FRIEND_LIST_QUALITY_REPORT_SQL = with_ctes(GRAPH) + """
SELECT 'repeated_row' AS defect, ((SELECT count(*) FROM friend_lists) - (SELECT count(*) FROM lists))::BIGINT AS n
UNION ALL SELECT 'empty_list', (SELECT count(*) FROM lists WHERE len(friends) = 0)
UNION ALL SELECT 'self_entry', (SELECT count(*) FROM raw_entries WHERE e.friend_id = user_id)
UNION ALL SELECT 'repeated_friend',
  (SELECT count(*) FROM raw_entries) - (SELECT count(*) FROM (SELECT DISTINCT user_id, e.friend_id FROM raw_entries))
UNION ALL SELECT 'null_mask', (SELECT count(*) FROM raw_entries WHERE e.mask IS NULL)
UNION ALL SELECT 'over_1000', (SELECT count(*) FROM degrees WHERE degree > 1000)
UNION ALL SELECT 'under_8', (SELECT count(*) FROM degrees WHERE degree < 8)
"""
