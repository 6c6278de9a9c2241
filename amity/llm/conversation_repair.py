"""Repair the turns of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, the last by the assistant; an empty one is sound too.  Edits keep a
turn, give it another role, delete it or insert an empty one.  Blank and repeated
turns must go.

The cheapest edits are a lightest derivation.  Its items say which turns are done
and which role stands last; a deduction joins such an item with what one turn
offers.  Items leave an agenda by (cost, edits so far), which never falls along a
derivation, so the first time an item comes up it is final.

Long conversations are cut into runs of ``RUN`` turns.  Each run is derived by
itself from every state to every other, then runs are joined by the same
deduction, ``FAN`` at a time.  No task holds more than one run or ``FAN`` results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.ordering import fold_groups, in_order, with_previous
from amity.sources import store

START, SYSTEM, USER, ASSISTANT = range(4)       # the role that stands last
SOUND_ENDS = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3    # costs; UNFINISHED is added for a truncated turn that stays
RUN, FAN = 512, 64

Weight = tuple[int, str]                        # cost, initials of the edits
Offers = dict[tuple[int, int], Weight]          # lightest edits that lead from one state to another

ROLE_AFTER = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


@lru_cache(maxsize=None)
def turn_offers(kind: str) -> Offers:
    """What one turn offers.  ``kind``: initial of its role and its fault (``.`` none, ``t`` truncated, ``d`` to delete)."""
    role, fault = kind
    offers = {(state, state): (DELETE, "D") for state in range(4)}
    if fault != "d":
        extra = UNFINISHED if fault == "t" else 0
        for state, allowed in ROLE_AFTER.items():
            for new in allowed:
                if new == role:
                    offers[state, STATE_OF[new]] = (KEEP + extra, "K")
                elif new != "s":
                    offers[state, STATE_OF[new]] = (REROLE + extra, "R")
    return offers


def lightest(pieces: list[Offers], start: int) -> dict[int, Weight]:
    """The lightest edits of all pieces from state ``start`` on, for every state they can end in."""
    agenda: list[tuple[int, str, int, int]] = [(0, "", 0, start)]
    final, ends = set(), {}
    while agenda:
        cost, audit, done, state = heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if done == len(pieces):
            ends[state] = cost, audit
        else:
            for (before, after), (more, edits) in pieces[done].items():
                if before == state and (done + 1, after) not in final:
                    heappush(agenda, (cost + more, audit + edits, done + 1, after))
        for new in ROLE_AFTER[state]:
            if new != "s" and (done, STATE_OF[new]) not in final:
                heappush(agenda, (cost + INSERT, audit + "I", done, STATE_OF[new]))
    return ends


def joined(pieces: list[Offers]) -> Offers:
    return {(start, end): weight for start in range(4) for end, weight in lightest(pieces, start).items()}


@lru_cache(maxsize=20_000)
def run_offers(kinds: str) -> Offers:
    """What a run of turns offers; short runs of the same kinds are common."""
    return joined([turn_offers(kinds[i:i + 2]) for i in range(0, len(kinds), 2)])


def fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: blank, duplicate, truncated or none."""
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(repeated, "duplicate") \
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("none")


def with_faults(conversations: DataFrame, work: str) -> DataFrame:
    """Ordered turns with ``at, conv_id, turn, role, text, initial, fault``."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 text("role").alias("role"), text("text").alias("text"))
    turns = turns.withColumn("same", F.sha2(F.to_json(F.struct("role", "text")), 256))
    turns = in_order(turns, ["conv_id", "turn", "same"], f"{work}/turns")
    copies = turns.groupBy("conv_id", "same").agg(F.min("at").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    return turns.join(copies, ["conv_id", "same"], "left") \
        .withColumn("fault", fault(F.col("text"), F.coalesce(F.col("at") > F.col("earliest"), F.lit(False)))) \
        .select("at", "conv_id", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), "fault")


OFFERS = "offers array<struct<start: int, end: int, cost: long, audit: string>>"
OFFERS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
BATCH_LETTERS = 1 << 20


def offer_batches(keys: pa.RecordBatch, found: Iterator[Offers]) -> Iterator[pa.RecordBatch]:
    """``conv_id, run`` with their offers, in batches of bounded size."""
    rows, size, first = [], 0, 0
    for at, offers in enumerate(found, 1):
        rows.append([{"start": a, "end": b, "cost": cost, "audit": audit} for (a, b), (cost, audit) in offers.items()])
        size += sum(len(audit) for _, audit in offers.values())
        if size > BATCH_LETTERS or at == keys.num_rows:
            part = keys.slice(first, at - first)
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("run"), pa.array(rows, OFFERS_ARROW)], names=["conv_id", "run", "offers"])
            rows, size, first = [], 0, at


def derive_runs(runs: DataFrame) -> DataFrame:
    """Offers of every run of turns."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from offer_batches(batch, map(run_offers, batch.column("kinds").to_pylist()))

    return runs.select("conv_id", "run", "kinds").mapInArrow(work, f"conv_id long, run long, {OFFERS}")


def join_runs(offers: DataFrame) -> DataFrame:
    """Offers of ``FAN`` neighbouring runs as those of one."""

    def pieces(group: list[dict]) -> list[Offers]:
        return [{(o["start"], o["end"]): (o["cost"], o["audit"]) for o in run["offers"]} for run in group]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from offer_batches(batch, (joined(pieces(group.as_py())) for group in batch.column("parts")))

    grouped = offers.groupBy("conv_id", F.expr(f"run div {FAN}").alias("run")) \
        .agg(F.array_sort(F.collect_list(F.struct("run", "offers"))).alias("parts"))
    return grouped.mapInArrow(work, f"conv_id long, run long, {OFFERS}")


def cheapest_edits(turns: DataFrame, work: str) -> DataFrame:
    """``conv_id, cost, audit, runs``: the cheapest edits, and where the turns of each run lie (``at`` of the first, and how many)."""
    code = F.concat(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-"),
                    F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", "t").otherwise("."))
    listed = F.array_sort(F.collect_list(F.struct("at", code.alias("kind"))))
    runs = turns.groupBy("conv_id", F.expr(f"at div {RUN}").alias("block")).agg(listed.alias("own")) \
        .select("conv_id", F.col("own")[0]["at"].alias("first"), F.size("own").alias("n"), F.array_join("own.kind", "").alias("kinds"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("first")) - 1
    runs = store.store_table(runs.withColumn("run", number.cast("long")), f"{work}/runs")
    offers, level = store.store_table(derive_runs(runs), f"{work}/offers-0"), 0
    while not offers.where("run > 0").isEmpty():
        level += 1
        offers = store.store_table(join_runs(offers), f"{work}/offers-{level}")
    sound = F.filter("offers", lambda o: (o["start"] == START) & o["end"].isin(*SOUND_ENDS))
    best = F.array_min(F.transform(sound, lambda o: F.struct(o["cost"].alias("cost"), o["audit"].alias("audit"))))
    places = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "n"))).alias("runs"))
    return offers.select("conv_id", best.alias("best")).join(places, "conv_id").select("conv_id", "best.cost", "best.audit", "runs")


def edited_places(edits: DataFrame) -> DataFrame:
    """``conv_id, place, at, new_role`` of the turns that a repaired conversation has.

    ``at`` is null for inserted turns, ``new_role`` for kept ones.  Roles follow
    from the number of turns: an odd one begins with a system turn.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, audit, runs in zip(*(batch.column(name) for name in ("conv_id", "audit", "runs"))):
                letters = np.frombuffer(audit.as_py().encode(), np.uint8)
                source = letters != ord("I")
                at = np.zeros(len(letters), np.int64)
                at[source] = np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in runs.as_py()])
                left = letters != ord("D")
                place = np.arange(left.sum())
                role = np.where((place - len(place) % 2) % 2 == 0, "user", "assistant")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), conv.as_py())), pa.array(place), pa.array(at[left], mask=~source[left]),
                     pa.array(role.astype(object), pa.string(), mask=letters[left] == ord("K"))], names=["conv_id", "place", "at", "new_role"])

    return edits.select("conv_id", "audit", "runs").mapInArrow(work, "conv_id long, place long, at long, new_role string")


class Repair(NamedTuple):
    """``conversations``: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.  ``turns``: ``conv_id, place, role, text``."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(conversations: DataFrame) -> Repair:
    """Find the faults of every conversation and repair it at the least cost.

    Takes ``conv_id, turn, role, text``; other columns are ignored.  Turns stand
    in the order of ``turn``, nulls first; those with the same number in a fixed
    order of their own.  Null roles and texts count as empty, so such turns are
    blank or get a role.  Of equal turns all but the first are duplicates.  Rows
    without ``conv_id`` belong to no conversation and are left out.  Of equally cheap edits the first in
    ASCII order of their initials (D, I, K, R) is taken.  An empty table gives
    empty results.  ``gaps`` counts the numbers missing between the first turn and the last,
    ``illegal`` the neighbours whose roles can't follow each other.
    """
    work = store.new_workspace(conversations.sparkSession, "conversation-repair")
    turns = store.store_table(with_faults(conversations, work), f"{work}/faults")
    edits = store.store_table(cheapest_edits(turns, work), f"{work}/edits")

    ahead = turns.select(F.col("at").alias("before"), F.col("conv_id").alias("other"), F.col("initial").alias("previous"))
    pairs = with_previous(turns.select("at", "conv_id", "initial")).join(ahead, "before").where("conv_id = other")
    illegal = pairs.where(~F.concat("previous", "initial").isin("su", "ua", "au")).groupBy("conv_id").agg(F.count("*").alias("illegal"))
    count = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))
    found = counts.join(illegal, "conv_id", "left").join(edits, "conv_id")
    found = found.select("conv_id", "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).alias("illegal"), "cost", "audit")

    texts = turns.select("at", F.col("role").alias("old_role"), "text")
    repaired = edited_places(edits).join(texts, "at", "left") \
        .select("conv_id", "place", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(found, repaired)


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: SHA-256 of ``role:text`` lines, to compare runs."""

    def digest(rows: Iterator[dict]) -> dict:
        total = hashlib.sha256()
        for n, row in enumerate(rows):
            total.update(f"{chr(10) if n else ''}{row['role']}:{row['text']}".encode())
        return {"repaired_sha256": total.hexdigest()}

    return fold_groups(turns, "conv_id", "place", digest, "conv_id long, repaired_sha256 string")
