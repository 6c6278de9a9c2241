"""Physical plan checks: no Python UDFs or Cartesian products, pruning and group limits."""

from amity.jobs import graph, ranking
from amity.operators import ranking as ranking_ops


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_mining_plan_stays_jvm_side(spark, small_dir):
    text = plan_text(graph.candidate_pairs(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "HashAggregate" in text


def test_pairs_are_not_shuffled_one_by_one(spark, small_dir):
    text = plan_text(graph.candidate_pairs(spark, small_dir))
    dealt = [line for line in text.splitlines() if "hashpartitioning(person1" in line]
    assert dealt and not any("person2" in line for line in dealt)


def test_edges_stay_when_oversized_groups_are_dropped(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as with tables of unknown size
    try:
        assert "SortMergeJoin" not in plan_text(graph.hub_groups_any_mask(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_friendships_are_only_dealt_by_pair(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(graph.labelled_candidates(spark, small_dir))
        assert "hashpartitioning(person1" in text and "hashpartitioning(friend_id" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_labels_come_along_with_the_pairs(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for query in (graph.labelled_candidates, ranking.non_friend_target_pairs):
            text = plan_text(query(spark, small_dir))
            assert "SortMergeJoin" not in text
            assert not any("hashpartitioning(person1" in line and "person2" in line for line in text.splitlines())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shard_read_prunes_partitions(spark, small_dir):
    text = plan_text(graph.pair_counts_shard(spark, small_dir))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "= 6)" in filters[0]


def test_top_k_uses_window_group_limit(spark, small_dir):
    directed = ranking.directed_candidate_scores(spark, small_dir)
    df = ranking_ops.top_k_per_user(directed, 100)
    assert "WindowGroupLimit" in plan_text(df)
