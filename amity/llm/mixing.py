"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words.  Its documents are ordered by size,
and each adds the source's expected number of copies (target / size of the
source) to a running sum that starts at one random offset for the source.  A
document is emitted once for each whole number the sum passes there.  So copies
differ by at most one within a source, and documents of every size are repeated
in the same proportion, which keeps the words taken close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.sources import store

WORD_BREAKS = " \t\n\x0b\x0c\r"
WEIGHTS = (3, 1, 2)
SHARE = 1.5         # words of the mix for each word of the input
MOST_COPIES = 2


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    inner = F.btrim(text, F.lit(WORD_BREAKS))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def numbered(rows: DataFrame, keys: Sequence[Column], path: str) -> DataFrame:
    """Add ``position``: the place of each row (from 0) in the order of ``keys``.

    Rows are sorted over all tasks and numbered within each; a running sum over
    the tasks' row counts, one row for each task, tells where a task begins.
    """
    spread = rows.repartitionByRange(*keys).sortWithinPartitions(*keys) \
        .withColumn("task", F.spark_partition_id()) \
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    spread = store.store_table(spread, path)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = spread.groupBy("task").count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    return spread.join(begins, "task").withColumn("position", F.col("begin") + F.col("place")).drop("task", "place", "begin")


def source_targets(sources: DataFrame, share: float, most_copies: float) -> DataFrame:
    """Add ``target`` to sources with ``weight`` and ``source_size``.

    ``share`` of all words is split by weight.  No source gets more than
    ``most_copies`` times its size; what it leaves is split again among the
    others, until no target is above its limit.
    """
    limit = F.col("source_size") * most_copies
    unit, full = 0.0, -1
    while True:
        capped = F.col("weight") * unit >= limit
        now = sources.agg(
            F.sum("source_size").alias("words"), F.count_if(capped).alias("full"),
            F.sum(F.when(capped, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weights")).first()
        if now.full == full or not now.weights:
            break
        full, unit = now.full, max(0.0, now.words * share - now.given) / now.weights
    return sources.withColumn("target", F.least(F.col("weight") * unit, limit.cast("double")))


def mix_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
               most_copies: float = MOST_COPIES, seed: int = 1) -> DataFrame:
    """How often the mix takes every document.

    Takes ``source`` and ``text``.  Returns ``row`` (a struct with the other
    columns of the document), ``size`` (its words; 0 for null), ``source_size``,
    ``target`` and ``copies``.  Sources take the weights in turn, in code point
    order; documents without a source form one more, last.  Repeated rows count
    as documents of their own.  The same table always gives the same mix.
    """
    work = store.new_workspace(docs.sparkSession, "mixing")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")) \
        .select("row", F.col("row.source").cast("string").alias("source"), word_count(F.col("row.text").cast("string")).alias("size"))
    ids = [F.col("row.doc_id")] if "doc_id" in docs.columns else []
    placed = numbered(rows, [F.col("source").asc_nulls_last(), F.col("size"), *ids], f"{work}/documents")
    sources = store.store_table(
        placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("first")), f"{work}/sources")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = numbered(sources, [F.col("first")], f"{work}/ordered-sources") \
        .withColumn("weight", F.get(turn, (F.col("position") % len(weights)).cast("int"))).drop("position")
    sources = source_targets(sources, share, most_copies) \
        .select(F.col("source").alias("of"), "source_size", "target", "first")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    before = F.col("position") - F.col("first")
    copies = F.floor(offset + (before + 1) * rate) - F.floor(offset + before * rate)
    return placed.join(sources, F.col("source").eqNullSafe(F.col("of"))) \
        .select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_copies` takes it, with its own columns."""
    return mix_copies(docs, **options).where("copies > 0") \
        .select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
