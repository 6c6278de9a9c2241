"""Evaluation operators: exact threshold curves, ROC area, best thresholds and NDCG.

Exact curves need running sums over scores in descending order.  A single
global window would run in one task, so the sums are taken in two levels:
distinct scores are aggregated (map-side combine), cut into at most
``buckets`` ordered ranges by approximate quantiles, summed per range, and each
score's running sum is its range's offset plus a window inside the range.  Only
the quantile cut points (at most ``buckets`` numbers) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.functions import discount, ideal_dcg
from amity.sources import store


def _per_score(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1.0).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1.0).cast("bigint").alias("neg"),
    )


def _cut_points(per_score: DataFrame, buckets: int) -> list[float]:
    """Ascending distinct cut points splitting the scores into about ``buckets`` ranges."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = per_score.agg(F.percentile_approx("score", probs, 10 * buckets).alias("q")).first()
    q = row["q"] if row is not None else None
    return sorted(set(v for v in (q or []) if v is not None))


def _range_index(score: Column, cuts: list[float]) -> Column:
    """Number of cut points strictly above the score: 0 for the highest range."""
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c > score))


def cumulative_counts(scored: DataFrame, score: str = "score", label: str = "label",
                      buckets: int = 256) -> DataFrame:
    """Per distinct score: ``pos``, ``neg``, ``tp``/``fp`` at ``score >= t`` and totals.

    The per-score table (one row per distinct score) is checkpointed into the
    shared checkpoint folder, so the scored input is computed once for both the
    cut points and the sums.
    """
    store.shared_folder(scored.sparkSession)    # in local mode an unset folder gets a temporary one
    per = _per_score(scored, score, label).checkpoint(eager=True)
    cuts = _cut_points(per, buckets)
    per = per.withColumn("b", _range_index(F.col("score"), cuts))
    totals = per.groupBy("b").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    before = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "b",
        F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("op"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"),
        F.sum("bp").over(everything).alias("P"),
        F.sum("bn").over(everything).alias("N"),
    )
    within = Window.partitionBy("b").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = per.join(F.broadcast(offsets), "b")
    return cum.select(
        "score", "pos", "neg",
        (F.col("op") + F.sum("pos").over(within)).cast("bigint").alias("tp"),
        (F.col("on") + F.sum("neg").over(within)).cast("bigint").alias("fp"),
        F.col("P").cast("bigint").alias("P"),
        F.col("N").cast("bigint").alias("N"),
    )


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "label",
                    beta: float = 2.0, buckets: int = 256) -> DataFrame:
    """Precision, recall, F1 and F-beta for every distinct score used as threshold.

    F-scores are computed from integer counts in one division:
    ``F_b = (1+b^2)tp / ((1+b^2)tp + b^2 fn + fp)``, which is 0 when tp is 0.
    """
    return curve_from_cumulative(cumulative_counts(scored, score, label, buckets), beta)


def curve_from_cumulative(cum: DataFrame, beta: float = 2.0) -> DataFrame:
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("P")
    fn = P - tp
    b2 = float(beta) ** 2
    return cum.select(
        F.col("score").alias("threshold"),
        "tp", "fp",
        (tp / (tp + fp)).alias("precision"),
        F.when(P > 0, tp / P).alias("recall"),
        F.when(tp > 0, 2.0 * tp / (2.0 * tp + fn + fp)).otherwise(F.lit(0.0)).alias("f1"),
        F.when(tp > 0, (1.0 + b2) * tp / ((1.0 + b2) * tp + b2 * fn + fp))
        .otherwise(F.lit(0.0)).alias("f_beta"),
    )


def _auc_from_cumulative(cum: DataFrame) -> DataFrame:
    """Trapezoidal ROC area: P(score of a positive > score of a negative), ties half."""
    P, N = F.first("P"), F.first("N")
    below = F.sum(F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg")))
    return cum.agg(
        F.when((P > 0) & (N > 0), below / (P.cast("double") * N)).alias("auc")
    )


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label",
                   buckets: int = 256) -> DataFrame:
    """Exact ROC area (one row); null when only one label value occurs."""
    return _auc_from_cumulative(cumulative_counts(scored, score, label, buckets))


def curve_and_auc(scored: DataFrame, score: str = "score", label: str = "label",
                  beta: float = 2.0, buckets: int = 256) -> tuple[DataFrame, DataFrame]:
    """Threshold curve and exact ROC area from one pass over the scored rows."""
    cum = cumulative_counts(scored, score, label, buckets)
    return curve_from_cumulative(cum, beta), _auc_from_cumulative(cum)


def area_under_roc_binned(scored: DataFrame, score: str = "score", label: str = "label",
                          bins: int = 1000) -> DataFrame:
    """ROC area from at most ``bins`` equal-frequency score ranges.

    Scores within one range count as tied.  With equal-frequency ranges the
    error is at most about half the largest range's share of the rows.
    """
    store.shared_folder(scored.sparkSession)    # in local mode an unset folder gets a temporary one
    rows = scored.select(F.col(score).cast("double").alias("score"), F.col(label).alias("label")).checkpoint()
    q = rows.agg(F.percentile_approx(
        "score", [i / bins for i in range(1, bins)], 20 * bins).alias("q")).first()
    cuts = sorted(set(v for v in ((q["q"] if q else None) or []) if v is not None))
    per = _per_score(rows, "score", "label").groupBy((-_range_index(F.col("score"), cuts)).alias("score")) \
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy("score").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    cum = per.select(
        "score", "pos", "neg",
        F.sum("neg").over(w).alias("fp"),
        F.sum("pos").over(everything).alias("P"),
        F.sum("neg").over(everything).alias("N"),
    )
    return _auc_from_cumulative(cum)


def score_histogram(scored: DataFrame, bins: int = 20, lo: float = 0.0, hi: float = 1.0,
                    score: str = "score", label: str = "label") -> DataFrame:
    """Pairs per label (1.0 friend, 0.0 not) and equal-width score bin over ``[lo, hi]``.

    Every row is counted: scores below ``lo`` fall in the first bin and scores
    at or above ``hi`` in the last, since boosted-tree scores can leave [0, 1].
    A null score or label forms its own row with a null bin.  Every (label, bin)
    cell appears, an empty one with 0 pairs.  ``share`` is the bin's fraction of
    its label's pairs.  The counts are a map-side combined aggregate, so only the
    result rows (at most two per bin plus the null ones) meet in the share window.
    """
    s = F.col(score).cast("double")
    raw = F.floor((s - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo))
    b = F.when(s.isNotNull(), F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))).cast("int")
    lab = F.when(F.col(label).isNotNull(), (F.col(label) == 1.0).cast("double"))
    counts = scored.groupBy(lab.alias("label"), b.alias("bin")).agg(F.count(F.lit(1)).alias("pairs"))
    grid = scored.sparkSession.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        F.inline(F.array(F.struct(F.lit(0.0).alias("label")), F.struct(F.lit(1.0).alias("label")))),
    )
    cells = grid.join(counts, ["label", "bin"], "full")
    pairs = F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint")
    per_label = Window.partitionBy("label")

    def edge(i: Column) -> Column:
        return (F.lit(lo * bins) + i * F.lit(hi - lo)) / F.lit(float(bins))

    return cells.select(
        "label", "bin",
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        pairs.alias("pairs"),
    ).withColumn(
        "share", F.when(F.sum("pairs").over(per_label) > 0,
                        F.col("pairs") / F.sum("pairs").over(per_label)).otherwise(F.lit(0.0))
    )


def best_threshold(curve: DataFrame) -> DataFrame:
    """The threshold with the largest F-beta; the larger threshold wins ties."""
    return curve.orderBy(F.desc("f_beta"), F.desc("threshold")).limit(1).select(
        "threshold", "f_beta"
    )


def metrics_report(curve: DataFrame, auc: DataFrame) -> DataFrame:
    """AUC plus the best precision, recall, F1 and F2, each at its own threshold."""
    best = curve.agg(*[
        F.max(F.struct(F.col(c).alias("value"), F.col("threshold").alias("threshold"))).alias(m)
        for m, c in (("precision", "precision"), ("recall", "recall"), ("f1", "f1"),
                     ("f2", "f_beta"))
    ])
    rows = best.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}.threshold").alias("threshold"),
                 F.col(f"{m}.value").alias("value"))
        for m in ("precision", "recall", "f1", "f2")
    ])))
    auc_row = auc.select(F.lit("auc").alias("metric"), F.lit(None).cast("double").alias("threshold"),
                         F.col("auc").alias("value"))
    return auc_row.unionByName(rows)


def per_user_hits(recs: DataFrame, truth: DataFrame, k: int = 100) -> DataFrame:
    """Per distinct truth user: truth size, list length, hits, first hit rank, DCG and NDCG."""
    links = truth.select("user_id", F.col("friend_id").alias("candidate_id"))
    truth_n = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("truth"))
    top = recs.where(F.col("rank") <= k).select("user_id", "candidate_id", "rank")
    listed = top.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed"))
    hits = top.join(links, ["user_id", "candidate_id"], "inner").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("rank").alias("best_rank"),
        F.sum(discount(F.col("rank"))).alias("dcg"),
    )
    per = truth_n.join(listed, "user_id", "left").join(hits, "user_id", "left")
    return per.select(
        "user_id",
        "truth",
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.col("best_rank").cast("int").alias("best_rank"),
        (F.coalesce("dcg", F.lit(0.0)) / ideal_dcg(F.col("truth"), k)).alias("ndcg"),
    )


def ndcg_at_k(recs: DataFrame, truth: DataFrame, k: int = 100) -> DataFrame:
    """Mean NDCG at ``k`` over distinct truth users (0 for a user without a list)."""
    return per_user_hits(recs, truth, k).agg(
        F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias("ndcg"),
        F.count(F.lit(1)).alias("users"),
    )


def ndcg_by_threshold(recs: DataFrame, truth: DataFrame, thresholds: list[float],
                      k: int = 100) -> DataFrame:
    """Mean NDCG at ``k`` for each score threshold, from one uncut top-``k`` table.

    ``recs`` is ranked by descending score before any cut, so cutting at ``t``
    keeps a prefix of each user's list and leaves the ranks unchanged.  Every
    threshold is therefore one conditional sum in a single aggregate pass;
    nothing is ranked or shuffled again per threshold.  Users are the distinct
    truth users, and a user whose list is empty at ``t`` scores 0.
    """
    ts = sorted(set(float(t) for t in thresholds))
    links = truth.select("user_id", F.col("friend_id").alias("candidate_id")).distinct()
    truth_n = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("truth"))
    top = recs.where(F.col("rank") <= k).select("user_id", "candidate_id", "score", "rank")
    hits = top.join(links, ["user_id", "candidate_id"], "inner").join(truth_n, "user_id")
    gain = discount(F.col("rank")) / ideal_dcg(F.col("truth"), k)
    s = F.col("score")
    listed = top.agg(*[F.count_if(s >= F.lit(t)).alias(f"l{i}") for i, t in enumerate(ts)])
    found = hits.agg(
        *[F.count_if(s >= F.lit(t)).alias(f"h{i}") for i, t in enumerate(ts)],
        *[F.sum(F.when(s >= F.lit(t), gain)).alias(f"g{i}") for i, t in enumerate(ts)],
    )
    users = truth_n.agg(F.count(F.lit(1)).alias("users"))
    # Three one-row aggregates, joined on a constant key.
    one = users.withColumn("_k", F.lit(1))
    for part in (listed, found):
        one = one.join(F.broadcast(part.withColumn("_k", F.lit(1))), "_k")
    rows = one.select("users", F.inline(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"l{i}").alias("recommended"),
                 F.col(f"h{i}").alias("hits"), F.col(f"g{i}").alias("gain"))
        for i, t in enumerate(ts)
    ])))
    return rows.select(
        "threshold",
        F.when(F.col("users") > 0, F.coalesce("gain", F.lit(0.0)) / F.col("users"))
        .otherwise(F.lit(0.0)).alias("ndcg"),
        F.col("recommended").cast("bigint").alias("recommended"),
        F.col("hits").cast("bigint").alias("hits"),
        F.col("users").cast("bigint").alias("users"),
    )


def precision_recall_at_k(recs: DataFrame, truth: DataFrame, k: int = 100) -> DataFrame:
    """Mean precision and recall at ``k``, hit rate and number of truth users."""
    per = per_user_hits(recs, truth, k)
    return per.agg(
        F.avg(F.col("hits") / F.lit(float(k))).alias("precision"),
        F.avg(F.col("hits") / F.col("truth")).alias("recall"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
        F.count(F.lit(1)).alias("users"),
    )
