"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles (lower-cased A-Z).
Two documents are linked when their sets have a Jaccard similarity of at least
``percent`` / 100; linked documents, directly or through others, form a group.

1. Each set gets ``BANDS * ROWS`` registers: the smallest of exponentially
   distributed hash values of its elements, kept as a step on an exponential
   scale.  Registers of a union are the larger ones of its parts, and the share
   of equal registers follows the similarity.
2. Equal sets become one class.  Classes that agree on all registers of a band
   are tied to the smallest class of that band value, never to each other, so
   a value shared by a million documents gives a million ties.
3. Tied classes form neighbourhoods.  Within one, pairs that share a band value
   and are not yet connected are estimated from how often either register is
   larger (maximum likelihood) and then confirmed on the full sets.
   A neighbourhood above ``BLOCK_SHINGLES`` is dealt out as pairs of blocks, so
   no task holds more than two blocks, and every pair still meets.
4. Confirmed links give the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.words import binary_column, mix, split_words, text_slices, windows
from amity.operators.components import connected_components
from amity.sources import store

SHINGLE = 5
BANDS, ROWS = 25, 5
STEP = 1.001            # ratio of neighbouring register steps
DOUBT = 0.13            # four standard errors of the estimate
BLOCK_SHINGLES = 3_000_000

_SEEDS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after another, and where each text's begin."""
    words = split_words(texts)
    n = words.counts
    every = windows(words.hashes(), SHINGLE)
    sizes = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    # A text shorter than a shingle is one shingle; its missing words must not come from the next text.
    for i in np.flatnonzero((n > 0) & (n < SHINGLE)):
        own = split_words(texts[i: i + 1]).hashes()
        every[words.first[i]] = windows(own, SHINGLE)[0]
    at = np.concatenate([[0], np.cumsum(sizes)])
    picked = every[np.repeat(words.first[:-1] - at[:-1], sizes) + np.arange(at[-1])]
    for a, b in zip(at[:-1], at[1:]):
        picked[a:b].sort()
    fresh = np.ones(len(picked), bool)
    fresh[1:] = picked[1:] != picked[:-1]
    fresh[at[:-1][sizes > 0]] = True
    return picked[fresh], np.concatenate([[0], np.cumsum(fresh)])[at]


def registers(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SetSketch registers (one row for each set; empty sets get zeros)."""
    out = np.zeros((len(at) - 1, len(_SEEDS)), np.uint16)
    full = np.flatnonzero(np.diff(at))
    if not len(full):
        return out
    piece = 1 << 15
    for a in range(0, len(full), 64):
        rows = full[a: a + 64]
        lo, hi = at[rows[0]], at[rows[-1] + 1]
        least = np.full((len(_SEEDS), len(rows)), np.iinfo(np.uint64).max, np.uint64)
        for p in range(lo, hi, piece):
            part = sets[p: min(p + piece, hi)]
            begin = np.clip(at[rows] - p, 0, None)
            here = np.flatnonzero((begin < len(part)) & (at[rows + 1] > p))
            for k, seed in enumerate(_SEEDS):
                found = np.minimum.reduceat(part * seed, begin[here])
                least[k, here] = np.minimum(least[k, here], found)
        value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
        out[rows] = np.clip(np.floor(1 - np.log(value) / np.log(STEP)), 0, 65535).T.astype(np.uint16)
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set and band."""
    grouped = sketch.reshape(len(sketch), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), grouped.shape[:2])
    for k in range(ROWS):
        key = mix(key * np.uint64(0x100000001B3) + grouped[:, :, k])
    return key


def likely_similar(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely similarity, given which registers are larger, reaches ``least``.

    The log-likelihood of the similarity is concave, so the sign of its slope
    at ``least`` says on which side the maximum lies.  Sizes must allow ``least``.
    """
    more = (one > many).sum(1)
    fewer = (one < many).sum(1)
    same = many.shape[1] - more - fewer
    u = size / (size + sizes)
    v = 1 - u
    c = (STEP - 1) / STEP
    chance = lambda x: -np.log1p(-x * c) / np.log(STEP)
    slope = lambda x: c / (1 - x * c) / np.log(STEP)
    x, y = np.maximum(u - v * least, 1e-9), np.maximum(v - u * least, 1e-9)
    rest = np.maximum(1 - chance(x) - chance(y), 1e-9)
    return same * (v * slope(x) + u * slope(y)) / rest >= more * v * slope(x) / chance(x) + fewer * u * slope(y) / chance(y)


def confirmed(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity, counted exactly."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def links_within(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which confirmed links connect (a spanning forest).

    ``sides``: the block of each set.  With two blocks only pairs across them
    are looked at; pairs inside a block meet in that block's own task.
    """
    if len(ids) == 2:
        return [(int(ids[0]), int(ids[1]))] if confirmed(*sets, percent) else []
    sizes = np.array([len(s) for s in sets])
    sketch = registers(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))
    group = np.arange(len(ids))
    crossing = sides.min() != sides.max()
    links = []
    for keys in band_keys(sketch).T:
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        for run in np.split(order, cuts):
            for k in range(len(run) - 1):
                one, rest = run[k], run[k + 1:]
                rest = rest[group[rest] != group[one]]
                if crossing:
                    rest = rest[sides[rest] != sides[one]]
                fits = 100 * np.minimum(sizes[rest], sizes[one]) >= percent * np.maximum(sizes[rest], sizes[one])
                rest = rest[fits]
                if not len(rest):
                    continue
                rest = rest[likely_similar(sketch[one], sketch[rest], sizes[one], sizes[rest], percent / 100 - DOUBT)]
                for other in rest:
                    if group[other] != group[one] and confirmed(sets[one], sets[other], percent):
                        links.append((int(ids[one]), int(ids[other])))
                        group[group == group[other]] = group[one]
    return links


def first_of_group(links: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """For links that connect whole groups, the smallest id of each group beside each of its ids."""
    first: dict[int, int] = {}

    def root(x: int) -> int:
        while first.setdefault(x, x) != x:
            first[x] = first[first[x]]
            x = first[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        first[max(a, b)] = min(a, b)
    return [(root(x), x) for x in list(first)]


def _sketches(batches):
    for batch in batches:
        for part in text_slices(batch):
            sets, at = shingle_sets(part.column("text"))
            sums = np.zeros((2, len(sets) + 1), np.uint64)
            np.cumsum(mix(sets ^ np.uint64(11)), out=sums[0, 1:])
            np.cumsum(mix(sets ^ np.uint64(29)), out=sums[1, 1:])
            prints = (sums[:, at[1:]] - sums[:, at[:-1]]).view(np.int64)
            keys = band_keys(registers(sets, at))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), pa.array(prints[0]), pa.array(prints[1]),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "print1", "print2", "bands"])


def _sets(batches):
    for batch in batches:
        for part in text_slices(batch):
            sets, at = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("hood"), part.column("blocks"), binary_column(sets, at)],
                                             names=["doc_id", "hood", "blocks", "shingles"])


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of near-duplicate documents.

    Takes ``doc_id`` (unique) and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id`` (the smallest doc_id of the group) and
    ``kept`` (true for that one document).  Texts without words, and null texts,
    have no shingles and stand alone.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = store.new_workspace(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = store.store_table(
        docs.mapInArrow(_sketches, "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>"), f"{work}/sketches")
    same_set = ["n_shingles", "print1", "print2"]
    classes = store.store_table(
        sketched.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id")), f"{work}/classes")
    banded = sketched.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi") \
        .select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    banded = store.store_table(banded.select("doc_id", "band"), f"{work}/bands")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b")
    shared = store.store_table(shared, f"{work}/shared-bands")
    ties = shared.select("a", "b").union(
        banded.join(shared.where("n > 2").select("band", "a"), "band").select("a", F.col("doc_id").alias("b")))
    hoods = store.store_table(
        connected_components(ties).select(F.col("id").alias("doc_id"), F.col("component").alias("hood")), f"{work}/hoods")
    blocks = hoods.join(sketched.select("doc_id", "n_shingles"), "doc_id").groupBy("hood") \
        .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = hoods.join(store.store_table(blocks, f"{work}/blocks"), "hood")
    sets = docs.join(members, "doc_id").mapInArrow(_sets, "doc_id long, hood long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("hood", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "blocks", "doc_id", "shingles")

    def find(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        found = links_within(table.column("doc_id").to_numpy(), table.column("block").to_numpy(), sets, percent)
        whole = table.num_rows > 0 and table.column("blocks")[0].as_py() == 1
        if whole:
            found = first_of_group(found)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64()),
                         "whole": pa.array([whole] * len(found), pa.bool_())})

    found = store.store_table(dealt.groupBy("hood", "low", "high").applyInArrow(find, "a long, b long, whole boolean"), f"{work}/links")
    # A neighbourhood of one block has its groups already; links between blocks are put together first.
    groups = found.where("whole").select("b", "a").union(connected_components(found.where("not whole"))).toDF("class_id", "group_id")
    named = store.store_table(
        classes.join(groups, "class_id", "left").select(*same_set, F.coalesce("group_id", "class_id").alias("group_id")), f"{work}/groups")
    group_of = F.coalesce("group_id", "doc_id")
    return sketched.select("doc_id", *same_set).join(named, same_set, "left") \
        .select("doc_id", "n_shingles", group_of.alias("component_id"), (group_of == F.col("doc_id")).alias("kept"))
