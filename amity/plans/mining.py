"""Candidate mining job: friend lists -> clean graph -> hub groups -> sharded pair counts.

Stages write their output into a workspace folder and record completion in a
progress log, so a rerun after a stop skips finished stages and shards and
redoes unfinished ones (dynamic partition overwrite replaces exactly the shards
of a pass).  The shard passes are the only loop, and by default there is one
pass over all shards; ``shards_per_pass`` trades extra passes over the groups
for a smaller shuffle when disk is short.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.config import MiningConfig
from amity.functions import shard_of
from amity.operators import graph, shared_friends
from amity.sources import store

STATS_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("n", T.LongType()),
])


@dataclass(frozen=True)
class MiningOutput:
    work: str

    @property
    def clean(self) -> str:
        return f"{self.work}/clean_friend_lists"

    @property
    def groups(self) -> str:
        return f"{self.work}/hub_groups"

    @property
    def crowded(self) -> str:
        return f"{self.work}/crowded_codes"

    @property
    def pair_counts(self) -> str:
        return f"{self.work}/pair_counts"

    @property
    def summary(self) -> str:
        return f"{self.work}/mining_summary"

    @property
    def stats(self) -> str:
        return f"{self.work}/_stats"


def _record(spark: SparkSession, out: MiningOutput, stage: str, part: int, n: int) -> None:
    spark.createDataFrame([(stage, part, int(n))], STATS_SCHEMA).coalesce(1).write.mode(
        "append").parquet(out.stats)


def clean_in_place(spark: SparkSession, lists: DataFrame, work: str) -> DataFrame:
    """Clean lists, of which only those of users who occur more than once are shuffled.

    Where the table has fewer splits than there are cores, all are dealt out.
    """
    if lists.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return graph.clean_friend_lists(lists)
    repeated = lists.groupBy(F.col("user_id").alias("again")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("again")
    repeated = store.store_table(repeated, f"{work}/repeated_users")
    same = F.col("user_id").eqNullSafe(F.col("again"))
    return graph.clean_entries(lists.join(repeated, same, "left_anti")) \
        .union(graph.clean_friend_lists(lists.join(repeated, same, "left_semi")))


def cleaned_lists(spark: SparkSession, lists: DataFrame, work: str, path: str | None = None) -> DataFrame:
    """The lists of :func:`clean_in_place` written to ``path``, or else below ``work``, and read back."""
    return store.store_table(clean_in_place(spark, lists, work), path or f"{work}/clean_friend_lists")


def store_clean_lists(spark: SparkSession, lists: DataFrame, out: MiningOutput) -> DataFrame:
    if not store.done_parts(spark, out.work, "clean"):
        cleaned_lists(spark, lists, out.work)
        store.mark_done(spark, out.work, "clean", [0])
    return spark.read.parquet(out.clean)


def store_hub_groups(spark: SparkSession, clean: DataFrame, out: MiningOutput,
                     cfg: MiningConfig) -> DataFrame:
    """Write the hub groups as a reusable table and read them back."""
    if not store.done_parts(spark, out.work, "hub_groups"):
        edges = graph.member_edges(clean, cfg)
        codes = graph.code_sizes(edges, cfg)
        crowded = store.store_table(codes.where(F.col("size") > cfg.max_group), out.crowded)
        store.store_table(graph.hub_groups(edges, cfg, graph.oversized_among(edges, crowded, cfg)), out.groups)
        store.mark_done(spark, out.work, "hub_groups", [0])
    return spark.read.parquet(out.groups)


def expansion_partitions(spark: SparkSession, groups: DataFrame, cfg: MiningConfig) -> int:
    """Tasks for the pair expansion, sized from the number of pair rows it will emit."""
    return partitions_for(spark, groups.agg(graph.pair_row_count(groups).alias("n")).first()["n"] or 0, cfg)


def partitions_for(spark: SparkSession, n_pairs: int, cfg: MiningConfig) -> int:
    wanted = math.ceil(n_pairs / cfg.pair_rows_per_partition)
    return max(spark.sparkContext.defaultParallelism, min(wanted, cfg.max_expansion_partitions))


def member_pairs(spark: SparkSession, clean: DataFrame, work: str, cfg: MiningConfig = MiningConfig(),
                 wanted: Callable[[Column], Column] | None = None, labelled: bool = False) -> DataFrame:
    """Pairs of members of every kept hub group, laid out for counting; with ``wanted`` only those with such a person.

    With ``labelled``, known friendships are added as pairs without a slot.

    Groups are counted first: the number of their pairs decides over how many
    tasks they are spread, and only what tells oversized ones is stored.
    """
    edges = graph.member_edges(clean, cfg)
    seen = Observation("code_sizes")
    kept = F.when(F.col("size") <= cfg.max_group, F.col("size") * (F.col("size") - 1) / 2)
    sizes = graph.code_sizes(edges, cfg).observe(seen, F.coalesce(F.sum(kept), F.lit(0)).cast("bigint").alias("pairs"))
    crowded = store.store_table(sizes.where(F.col("size") > cfg.max_group), f"{work}/crowded_codes")
    partitions = partitions_for(spark, seen.get["pairs"], cfg)
    groups = graph.hub_groups(edges, cfg, graph.oversized_among(edges, crowded, cfg), partitions)
    known = graph.known_friends(clean, cfg, wanted) if labelled else None
    return graph.pairs_by_person(groups, partitions, wanted=wanted, spread=False, known=known)


def store_pair_counts(spark: SparkSession, groups: DataFrame, clean: DataFrame, out: MiningOutput,
                      cfg: MiningConfig) -> None:
    """Write the candidates by shard, with the ``label`` that tells known friendships."""
    finished = store.done_parts(spark, out.work, "pair_counts")
    todo = [s for s in range(cfg.shards) if s not in finished]
    if not todo:
        return
    partitions = expansion_partitions(spark, groups, cfg)
    step = max(1, cfg.shards_per_pass)
    for start in range(0, len(todo), step):
        batch = todo[start:start + step]
        shard_filter = None
        if len(batch) < cfg.shards:
            shard_filter = shard_of(F.col("person1"), cfg.shards).isin(batch)
        rows = graph.pairs_by_person(groups, partitions, shard_filter, known=graph.known_friends(clean, cfg))
        counts = graph.labelled_friend_counts(rows, cfg)
        seen = Observation(f"pairs_{batch[0]}")
        counts = counts.observe(seen, F.count(F.lit(1)).alias("distinct_pairs"))
        store.write_pair_counts(graph.filter_candidates(counts, cfg), out.pair_counts)
        _record(spark, out, "distinct_pairs", batch[0], 0 if groups.isEmpty() else seen.get["distinct_pairs"])
        store.mark_done(spark, out.work, "pair_counts", batch)


def mining_summary(spark: SparkSession, out: MiningOutput, cfg: MiningConfig) -> DataFrame:
    """Per-stage counts of a finished mining run, built from its written tables."""
    clean = spark.read.parquet(out.clean)
    groups = spark.read.parquet(out.groups)
    cands = store.read_labelled_pair_counts(spark, out.pair_counts)
    positives = graph.positive_pairs(clean)
    oversized = graph.oversized_among(graph.member_edges(clean, cfg), spark.read.parquet(out.crowded), cfg)
    stats = spark.read.schema(STATS_SCHEMA).parquet(out.stats)

    def one(stage: str, df: DataFrame, n) -> DataFrame:
        return df.agg(n.cast("bigint").alias("n")).select(F.lit(stage).alias("stage"), "n")

    count = F.count(F.lit(1))
    in_mining = F.count_if(F.size("friends").between(cfg.min_degree, cfg.max_degree))
    parts = [
        one("core_users", clean, count),
        one("dropped_by_degree", clean, count - in_mining),
        one("hub_groups", groups, count),
        one("oversized_groups", oversized, count),
        one("pair_rows", groups, graph.pair_row_count(groups)),
        one("distinct_pairs", stats.where(F.col("stage") == "distinct_pairs")
            .dropDuplicates(["part"]), F.coalesce(F.sum("n"), F.lit(0))),
        one("candidates", cands, count),
        one("positives", positives, count),
        one("labelled_positive", cands, F.count_if(F.col("label") == 1.0)),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def mine_candidate_pairs(spark: SparkSession, lists: DataFrame, work: str,
                         cfg: MiningConfig = MiningConfig()) -> MiningOutput:
    """Run (or resume) the mining job in ``work``; returns the locations of its tables."""
    out = MiningOutput(work)
    clean = store_clean_lists(spark, lists, out)
    groups = store_hub_groups(spark, clean, out, cfg)
    store_pair_counts(spark, groups, clean, out, cfg)
    if not store.done_parts(spark, out.work, "summary"):
        store.store_table(mining_summary(spark, out, cfg).coalesce(1), out.summary)
        store.mark_done(spark, out.work, "summary", [0])
    return out


def mine_all_candidate_pairs(spark: SparkSession, clean: DataFrame, work: str,
                             cfg: MiningConfig = MiningConfig()) -> DataFrame:
    """Every pair with more than ``more_than`` common friends, without limits on list length or popularity.

    ``clean`` holds clean lists.  The candidates are written by shard and read back.
    """
    counts = _all_pair_counts(spark, clean, work, cfg)
    store.write_pair_counts(counts, f"{work}/pair_counts")
    return store.read_pair_counts(spark, f"{work}/pair_counts")


def _all_pair_counts(spark: SparkSession, clean: DataFrame, work: str, cfg: MiningConfig,
                     changed: DataFrame | None = None) -> DataFrame:
    entries = shared_friends.list_entries(clean, cfg)
    popular = store.store_table(shared_friends.popular_entries(entries), f"{work}/popular_entries")
    groups = store.store_table(shared_friends.member_groups(entries, popular, cfg, changed), f"{work}/member_groups")
    pairs = shared_friends.member_pairs(groups, expansion_partitions(spark, groups, cfg), cfg)
    return shared_friends.count_shared(pairs, popular, cfg)


def update_candidate_pairs(spark: SparkSession, stored: DataFrame, clean: DataFrame, changed: DataFrame, work: str,
                           cfg: MiningConfig = MiningConfig()) -> tuple[DataFrame, DataFrame]:
    """Bring stored candidates up to date after the lists of ``changed`` users (``user_id``) changed.

    ``clean`` holds all lists as they are now.  Only pairs with a changed user
    are counted again.  Returns the new candidates, written by shard, with their
    ``previous`` count (null if new), and one row with the numbers of
    ``added``, ``changed`` and ``removed`` pairs.
    """
    changed = changed.select("user_id").distinct()
    recounted = _all_pair_counts(spark, clean, work, cfg, changed)
    touched = stored
    for person in ("person1", "person2"):
        touched = touched.join(changed.select(F.col("user_id").alias(person), F.lit(True).alias(f"{person}_changed")),
                               person, "left")
    is_touched = F.col("person1_changed").isNotNull() | F.col("person2_changed").isNotNull()
    old = touched.where(is_touched).select("person1", "person2", F.col("common_friends").alias("previous"),
                                           F.col("slot_counts").alias("previous_slots"))
    merged = store.store_table(recounted.join(old, ["person1", "person2"], "full"), f"{work}/recounted")
    kept = touched.where(~is_touched).select(*stored.columns, F.col("common_friends").alias("previous"))
    store.write_pair_counts(merged.where("common_friends is not null").select(*stored.columns, "previous").unionByName(kept),
                            f"{work}/pair_counts")
    report = store.store_table(merged.agg(
        F.count_if(F.col("previous").isNull()).alias("added"),
        F.count_if(F.col("slot_counts") != F.col("previous_slots")).alias("changed"),
        F.count_if(F.col("common_friends").isNull()).alias("removed")), f"{work}/changes")
    updated = spark.read.schema(f"{store.PAIR_COUNTS_SCHEMA}, previous bigint").parquet(f"{work}/pair_counts")
    return updated.select(*stored.columns, "previous"), report
