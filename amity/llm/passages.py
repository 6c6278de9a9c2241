"""Find passages that stand in more than one document, by a sparse suffix array.

A suffix is a document from some word on.  Only suffixes that begin at
minimisers are kept: word sequences whose hash is the smallest of their
surroundings.  Which ones these are depends on the words alone, so two copies of
a passage of ``LEAST_WORDS`` words have one in common.  In sorted order the
closest suffixes are neighbours.  Neighbours from different documents are
extended to the right and to the left; what matches over ``LEAST_WORDS`` words
or more is a repeated passage.  Longer passages hold several such places, whose
spans overlap and are joined.

Where a minimiser stands in more than two places, the closest neighbour may be
any of many documents that go on alike, and not the one that also shares the
words before.  There all windows of ``LEAST_WORDS`` words are matched by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.words import Words, binary_column, split_words, text_slices, windows
from amity.sources import store

LEAST_WORDS = 50
GRAM = 10
SURROUNDINGS = LEAST_WORDS - GRAM + 1

_SUFFIXES = pa.schema([("gram", pa.int64()), ("follows", pa.binary()), ("doc_id", pa.int64()), ("at", pa.int32()), ("precedes", pa.binary())])


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` over every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (width - size)], values[width - size:])


def minimisers(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the content-selected words, and the hash of the words there."""
    grams = windows(hashes, GRAM)
    if len(grams) < SURROUNDINGS:
        return np.zeros(0, np.int64), grams[:0]
    least = sliding(np.minimum, grams, SURROUNDINGS)
    ends = np.repeat(words.first[1:], words.counts)
    least[np.arange(len(least)) + LEAST_WORDS > ends[: len(least)]] = 0     # reaches into the next text
    padded = np.concatenate([np.zeros(SURROUNDINGS - 1, np.uint64), least, np.zeros(SURROUNDINGS - 1, np.uint64)])
    picked = sliding(np.maximum, padded, SURROUNDINGS) == grams
    picked[1:] &= grams[1:] != grams[:-1]       # of one word over and over, the first place is enough
    at = np.flatnonzero(picked)
    return at, grams[at]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            at, grams = minimisers(words, words.hashes())
            doc = np.searchsorted(words.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), part.column("doc_id").take(pa.array(doc)), pa.array((at - words.first[doc]).astype(np.int32))],
                names=["gram", "doc_id", "at"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words after and before each wanted place, as 16-bit hashes; zeros stand beyond a text."""
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            hashes = words.hashes()
            wanted = part.column("at")
            at = wanted.flatten().to_numpy() + np.repeat(words.first[:-1], wanted.value_lengths().to_numpy())
            doc = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
            short = np.append((hashes >> np.uint64(48)) | np.uint64(1), np.uint64(0)).astype(">u2")
            near = at[:, None] + np.arange(LEAST_WORDS)
            follows = short[np.where(near < words.first[doc + 1][:, None], near, len(hashes))]
            near = at[:, None] - 1 - np.arange(LEAST_WORDS)
            precedes = short[np.where(near >= words.first[doc][:, None], near, len(hashes))]
            rows = np.arange(len(at) + 1) * LEAST_WORDS
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows(hashes, GRAM)[at].view(np.int64)), binary_column(follows.ravel(), rows), part.column("doc_id").take(pa.array(doc)),
                 pa.array((at - words.first[doc]).astype(np.int32)), binary_column(precedes.ravel(), rows)],
                names=["gram", "follows", "doc_id", "at", "precedes"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows of LEAST_WORDS words whose minimiser is one of the document's ``grams``."""
    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            hashes = words.hashes()
            grams, whole = windows(hashes, GRAM), windows(hashes, LEAST_WORDS)
            for i, wanted in enumerate(part.column("grams")):
                first, last = words.first[i], words.first[i + 1] - LEAST_WORDS + 1
                if last <= first:
                    continue
                least = sliding(np.minimum, grams[first: last + SURROUNDINGS - 1], SURROUNDINGS)
                start = np.flatnonzero(np.isin(least, wanted.values.to_numpy().view(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole[first + start].view(np.int64)), pa.array(np.full(len(start), part.column("doc_id")[i].as_py(), np.int64)),
                     pa.array(start.astype(np.int64))], names=["window", "doc_id", "start"])


def matches(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes, the words before and after each that its closest neighbour from another document shares."""
    n = table.num_rows
    gram, doc = table.column("gram").to_numpy(), table.column("doc_id").to_numpy()
    side = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), ">u2").reshape(n, LEAST_WORDS)
    follows, precedes = side("follows"), side("precedes")
    new = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    run = np.cumsum(np.append(True, doc[1:] != doc[:-1])) - 1
    edges = np.append(new, n)
    left, right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for other in (edges[run] - 1, edges[run + 1]):      # the last suffix of the document before, the first of the one after
        rows = np.flatnonzero((other >= 0) & (other < n))
        rows = rows[gram[rows] == gram[other[rows]]]
        shared = lambda x: np.where((same := (x[rows] == x[other[rows]]) & (x[rows] > 0)).all(1), LEAST_WORDS, same.argmin(1))
        before, after = shared(precedes), shared(follows)
        longer = before + after > left[rows] + right[rows]
        left[rows[longer]], right[rows[longer]] = before[longer], after[longer]
    return left, right


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of sorted suffixes; also the suffixes of the outer documents, whose neighbours may be in other tasks."""
    table = pa.Table.from_batches(batches, _SUFFIXES)
    if not table.num_rows:
        return
    left, right = matches(table)
    doc, at = table.column("doc_id").to_numpy(), table.column("at").to_numpy()
    changes = np.flatnonzero(doc[1:] != doc[:-1])
    edge = np.ones(len(doc), bool)
    if len(changes):
        edge[changes[0] + 1: changes[-1] + 1] = False
    long = left + right >= LEAST_WORDS
    spans = table.select(["doc_id"]).append_column("start", pa.array(at - left)).append_column("stop", pa.array(at + right))
    answer = pa.concat_tables([spans.filter(pa.array(long)), table.filter(pa.array(edge))], promote_options="default")
    yield from answer.select(["doc_id", "start", "stop", *(c for c in _SUFFIXES.names if c != "doc_id")]).combine_chunks().to_batches(10_000)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of LEAST_WORDS words or more that also stand in another document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each passage: ``doc_id, start, stop`` in words (from 0, ``stop``
    exclusive).  Case does not matter.  Rows with the same id are one document;
    rows without an id, and null or short texts, have no passages.
    """
    work = store.new_workspace(docs.sparkSession, "passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id is not null and text is not null")
    anchors = store.store_table(docs.mapInArrow(_anchors, "gram long, doc_id long, at int"), f"{work}/anchors")
    shared = anchors.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).where("low < high")
    wanted = anchors.join(shared, "gram", "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("at"))
    suffixes = store.store_table(
        docs.join(wanted, "doc_id").mapInArrow(_suffixes, "gram long, follows binary, doc_id long, at int, precedes binary"), f"{work}/suffixes")

    order = ["gram", "follows", "doc_id", "at"]
    found_schema = "doc_id long, start long, stop long, gram long, follows binary, at int, precedes binary"
    found = store.store_table(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, found_schema), f"{work}/neighbours")
    # The outer suffixes of all tasks: a few for each task.
    outer = found.where("gram is not null").select(*_SUFFIXES.names).repartition(1).sortWithinPartitions(*order)
    spans = found.where("gram is null").union(outer.mapInArrow(_compare, found_schema).where("gram is null")).select("doc_id", "start", "stop")

    crowded = anchors.join(shared.where("n > 2"), "gram", "left_semi").groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))
    covering = store.store_table(docs.join(crowded, "doc_id").mapInArrow(_windows, "window long, doc_id long, start long"), f"{work}/windows")
    common = covering.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    spans = spans.union(covering.join(common, "window", "left_semi").select("doc_id", "start", (F.col("start") + LEAST_WORDS).alias("stop")))

    in_order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reach = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.distinct().withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    return apart.withColumn("passage", F.sum("new").over(in_order)).groupBy("doc_id", "passage") \
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop")).select("doc_id", "start", "stop")
