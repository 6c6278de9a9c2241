"""Sort rows over all tasks, and fold the ordered rows of every group.

A group may hold a large part of all rows: sorting splits it over many tasks,
and folding streams it through one with a state of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from amity.sources import store

PART_BITS = 33      # monotonically_increasing_id: the task above these bits, the row in it below


def in_order(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows``, stored under ``path``, with ``at``, which rises in the order of those columns (nulls first).

    Equal rows can lie in several tasks.  Within a task, ``at`` rises by one.
    """
    spread = rows.withColumn("at", F.monotonically_increasing_id())
    ordered = spread.repartitionByRange(*order, "at").sortWithinPartitions(*order, "at")
    return store.store_table(ordered.withColumn("at", F.monotonically_increasing_id()), path)


def with_previous(ordered: DataFrame) -> DataFrame:
    """Add ``before``, the ``at`` of the row ahead of each; null for the first of all."""
    part = F.shiftright("at", PART_BITS)
    ends = [tuple(r) for r in ordered.groupBy(part.alias("part")).agg(F.max("at")).orderBy("part").collect()]    # one row for each task
    ahead = [(there, last) for (_, last), (there, _) in zip(ends, ends[1:])]
    bounds = ordered.sparkSession.createDataFrame(ahead, "part long, ahead long")
    first = F.col("at") == F.shiftleft(part, PART_BITS)
    return ordered.withColumn("part", part).join(F.broadcast(bounds), "part", "left") \
        .withColumn("before", F.when(first, F.col("ahead")).otherwise(F.col("at") - 1)).drop("part", "ahead")


def fold_groups(rows: DataFrame, key: str, order: str, fold: Callable[[Iterator[dict]], dict], schema: str) -> DataFrame:
    """One row for each value of ``key``: what ``fold`` makes of an iterator over its rows in order.

    ``fold`` must read the iterator to its end.  Rows are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in batch.to_pylist())
        head = next(stream, None)

        def own() -> Iterator[dict]:
            nonlocal head
            value = head[key]
            while head is not None and head[key] == value:
                yield head
                head = next(stream, None)

        found = []
        while head is not None:
            value = head[key]
            found.append({key: value} | fold(own()))
            if len(found) == 1000 or head is None:
                yield pa.RecordBatch.from_pylist(found, schema=wanted)
                found = []

    wanted = to_arrow_schema(StructType.fromDDL(schema))
    return rows.repartition(key).sortWithinPartitions(key, order).mapInArrow(run, schema)
