"""Graph operators: clean adjacency, reversed graph, member pairs and common-friend counts.

The mining flow is::

    friend lists -> clean lists -> degree filter -> edges with slots
      -> hub groups (friend, mask) of 2..2000 members
      -> member pairs -> per-pair counts -> candidates (> 8 common friends)

Hub groups are counted before any members are collected, so an oversized group
(a celebrity listed by a tenth of all users) is never gathered into one task:
its edges are removed by an anti join with the oversized keys, and only groups
of at most ``max_group`` members are collected and expanded into pairs.

Pairs far outnumber edges, so for counting they are not shuffled one by one: a
person gets the other members of a group as one packed list (see
:func:`pairs_by_person`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.config import MiningConfig
from amity.functions import mask_slot, shard_of

_DEFAULT = MiningConfig()
_LOW_BITS = 32      # of an id; the bits above are mostly equal for all members of a group and then left out


def _sorted_entries(user: Column, friends: Column) -> Column:
    """Entries without self, null mask as 0, sorted by (friend_id, mask)."""
    return F.sort_array(
        F.transform(
            F.filter(friends, lambda e: e["friend_id"] != user),
            lambda e: F.struct(
                e["friend_id"].alias("friend_id"),
                F.coalesce(e["mask"], F.lit(0).cast("bigint")).alias("mask"),
            ),
        )
    )


def _last_per_friend(entries: Column) -> Column:
    """Of entries sorted by (friend_id, mask), the last of each friend_id: its largest mask.

    Each entry is paired with the next entry's friend_id (``zip_with`` against a
    shifted copy), so no lambda refers to the whole list and the cost stays
    linear even when Catalyst inlines ``entries`` into several expressions.
    """
    ids = F.transform(entries, lambda e: e["friend_id"])
    following = F.concat(
        F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0))),
        F.array(F.lit(None).cast("bigint")),
    )
    paired = F.zip_with(entries, following, lambda e, n: F.struct(e.alias("e"), n.alias("n")))
    kept = F.filter(
        paired,
        lambda p: p["e"].isNotNull() & (p["n"].isNull() | (p["n"] != p["e"]["friend_id"])),
    )
    return F.transform(kept, lambda p: p["e"])


def clean_friend_lists(lists: DataFrame) -> DataFrame:
    """One clean adjacency row per core user.

    Repeated upload rows are identical, so one row per ``user_id`` is kept (a
    hash aggregate with map-side combine); the list itself is cleaned row-locally
    with array functions, without a shuffle of its entries.
    """
    return clean_entries(lists.groupBy("user_id").agg(F.first("friends").alias("friends")))


def clean_entries(one_per_user: DataFrame) -> DataFrame:
    """Clean the list of every row.

    The sorted list is its own column, so the look-ahead filter reads it instead
    of re-sorting.  Most lists name every friend once and need no such filter.
    """
    sorted_lists = one_per_user.select(
        "user_id", _sorted_entries(F.col("user_id"), F.col("friends")).alias("_sorted")
    )
    once = F.size(F.array_distinct("_sorted.friend_id")) == F.size("_sorted")
    return sorted_lists.select("user_id", F.when(once, F.col("_sorted")).otherwise(_last_per_friend(F.col("_sorted"))).alias("friends"))


def core_users(clean: DataFrame) -> DataFrame:
    """Users who own a friend list (possibly empty)."""
    return clean.select("user_id")


def filter_by_degree(clean: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Users whose clean list length lies within the inclusive mining bounds."""
    degree = F.size("friends").cast("bigint")
    return clean.select("user_id", degree.alias("degree"), "friends").where(
        F.col("degree").between(cfg.min_degree, cfg.max_degree)
    )


def explode_edges(clean: DataFrame) -> DataFrame:
    """One row per directed friend entry ``(user_id, friend_id, mask)``."""
    return clean.select("user_id", F.inline("friends"))


def assign_mask_slots(edges: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    return edges.withColumn("slot", mask_slot(F.col("mask"), cfg.slots))


def _hub_key(cfg: MiningConfig) -> list[str]:
    return ["hub_id", "mask"] if cfg.match_mask else ["hub_id"]


def member_edges(clean: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Edges of the mining members (degree filtered), keyed by hub, with slots."""
    members = filter_by_degree(clean, cfg)
    edges = assign_mask_slots(explode_edges(members.select("user_id", "friends")), cfg)
    return edges.withColumnRenamed("friend_id", "hub_id")


def hub_sizes(edges: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Member count of every hub key (a partial/final hash aggregate; skew-safe)."""
    return edges.groupBy(*_hub_key(cfg)).agg(F.count(F.lit(1)).alias("size"))


def oversized_hub_groups(edges: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Hub keys dropped for having more than ``max_group`` members."""
    sizes = hub_sizes(edges, cfg).where(F.col("size") > cfg.max_group)
    return sizes.withColumn("pairs_avoided", (F.col("size") * (F.col("size") - 1) / 2).cast("bigint"))


def code_sizes(edges: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Edges with every hash ``code`` of a hub key: at least as many as its keys have members, in a third of the room."""
    return edges.groupBy(F.hash(*_hub_key(cfg)).alias("code")).agg(F.count(F.lit(1)).alias("size"))


def oversized_among(edges: DataFrame, codes: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """The oversized hub keys, of which only those under a large code of :func:`code_sizes` are counted."""
    crowded = codes.where(F.col("size") > cfg.max_group).select("code")
    return oversized_hub_groups(edges.withColumn("code", F.hash(*_hub_key(cfg))).join(F.broadcast(crowded), "code", "left_semi"), cfg)


def hub_groups(edges: DataFrame, cfg: MiningConfig = _DEFAULT, oversized: DataFrame | None = None,
               partitions: int | None = None) -> DataFrame:
    """For each kept hub key, its members sorted by user id.

    Keys are counted first, and the edges of oversized ones are dropped before
    they are shuffled by key, so no collected group exceeds ``max_group``
    members.  Each oversized key stands for more than ``max_group`` edges, so the
    keys are few enough to broadcast, and the edges stay where they are.  With
    ``match_mask`` every member of a group shares the group's slot; otherwise
    ``mask`` is absent and members are plain ids.  ``oversized`` passes keys
    that were counted before, and ``partitions`` the number of tasks that
    collect the groups.
    """
    key = _hub_key(cfg)
    if oversized is None:
        oversized = oversized_among(edges, code_sizes(edges, cfg), cfg)
    kept_edges = edges.join(F.broadcast(oversized.select(*key)), key, "left_anti")
    if partitions:
        kept_edges = kept_edges.select(*key, "user_id").repartition(partitions, *key)
    fits = F.col("size") >= cfg.min_group
    groups = kept_edges.groupBy(*key).agg(F.sort_array(F.collect_list("user_id")).alias("members")) \
        .withColumn("size", F.size("members").cast("bigint")).where(fits)
    if not cfg.match_mask:
        return groups.select(*key, "size", "members")
    # The slot follows from the mask, so edges are shuffled without it.
    slot = mask_slot(F.col("mask"), cfg.slots)
    return groups.withColumn("slot", slot).select(
        *key, "slot", "size",
        F.transform("members", lambda user: F.struct(user.alias("user_id"), F.col("slot").alias("slot"))).alias("members"))


def pair_row_count(groups: DataFrame) -> Column:
    """Aggregate expression: number of member pairs the groups expand to."""
    return F.coalesce(F.sum(F.col("size") * (F.col("size") - 1) / 2), F.lit(0)).cast("bigint")


def hub_member_pairs(groups: DataFrame, partitions: int | None = None,
                     shard_filter: Column | None = None) -> DataFrame:
    """Every unordered member pair of every group, ``person1 < person2``.

    A group of ``s`` members gives ``s(s-1)/2`` rows.  Groups are spread over
    ``partitions`` tasks first (sized from the pair count) so that large groups
    do not pile up in the few tasks adaptive execution would leave for a small
    groups table.  ``shard_filter`` (a predicate on ``person1``) lets one pass
    expand only the pairs of some shards; it is applied between the two
    explodes, before the quadratic step.
    """
    key = [c for c in ("hub_id", "mask") if c in groups.columns]
    slot = [c for c in ("slot",) if c in groups.columns]
    # Plain ids are copied for every member, the slot is the same for all.
    ids = F.transform("members", lambda m: m["user_id"]) if slot else F.col("members")
    groups = groups.select(*key, *slot, ids.alias("ids"))
    if partitions:
        groups = groups.repartition(partitions, *key)
    first = groups.select(*key, *slot, "ids", F.posexplode("ids").alias("pos", "person1"))
    if shard_filter is not None:
        first = first.where(shard_filter)
    rest = F.slice("ids", F.col("pos") + 2, F.size("ids"))
    return first.select(*key, "person1", F.explode(rest).alias("person2"), *slot)


def low_bits(person: Column) -> Column:
    return F.shiftright(F.shiftleft(person, 64 - _LOW_BITS), 64 - _LOW_BITS).cast("int")


def high_bits(person: Column) -> Column:
    return F.shiftright(person, _LOW_BITS)


def whole_id(high: Column, low: Column) -> Column:
    return F.shiftleft(high, _LOW_BITS).bitwiseOR(low.cast("bigint").bitwiseAND((1 << _LOW_BITS) - 1))


def known_friends(clean: DataFrame, cfg: MiningConfig = _DEFAULT, wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """The friends with larger ids whom each mining member lists, packed as in :func:`pairs_by_person` and without a slot.

    With ``wanted``, a predicate on a person, only friendships with such a person.
    """
    user = F.col("user_id")
    later = F.filter(F.transform("friends", lambda e: e["friend_id"]), lambda friend: friend > user)
    if wanted:
        later = F.when(wanted(user), later).otherwise(F.filter(later, wanted))
    lists = filter_by_degree(clean, cfg).select(user, later.alias("ids")).where(F.size("ids") > 0)
    far = F.exists("ids", lambda friend: high_bits(friend) != high_bits(user))
    return lists.select(user.alias("person1"), F.lit(None).cast("int").alias("slot"), F.transform("ids", low_bits).alias("low"),
                        F.when(far, F.transform("ids", high_bits)).alias("high"))


def pairs_by_person(groups: DataFrame, partitions: int, shard_filter: Column | None = None,
                    wanted: Callable[[Column], Column] | None = None, spread: bool = True,
                    known: DataFrame | None = None) -> DataFrame:
    """``person1, person2`` (and ``slot``) of every pair of :func:`hub_member_pairs`, all pairs of a ``person1`` in one task.

    Only lists of members are shuffled, with about four bytes for each pair, and
    counting the pairs needs no further shuffle.  Ids are packed once for a
    group, and each person gets a slice.  ``partitions`` follows from the number
    of pairs; without ``spread`` the groups already lie in as many.  With
    ``wanted``, a predicate on a person, only pairs with such a person are built.
    ``known`` adds friendships of :func:`known_friends`, as pairs without a slot.
    """
    key = [c for c in ("hub_id", "mask") if c in groups.columns]
    slot = [c for c in ("slot",) if c in groups.columns]
    ids = F.transform("members", lambda m: m["user_id"]) if slot else F.col("members")
    if spread:
        groups = groups.select(*key, *slot, ids.alias("ids")).repartition(partitions, *key)
    else:
        groups = groups.select(*slot, ids.alias("ids"))
    one_high = high_bits(F.array_min("ids")) == high_bits(F.array_max("ids"))
    packed = groups.select(*slot, "ids", F.transform("ids", low_bits).alias("low"), F.when(~one_high, F.transform("ids", high_bits)).alias("high"),
                           (F.filter("ids", wanted) if wanted else F.lit(None)).alias("some"))
    first = packed.select(*slot, "low", "high", "some", F.posexplode("ids").alias("pos", "person1"))
    if shard_filter is not None:
        first = first.where(shard_filter)
    low = F.slice("low", F.col("pos") + 2, F.size("low"))
    high = F.slice("high", F.col("pos") + 2, F.size("low"))
    if wanted:
        first = first.withColumn("some", F.when(~wanted(F.col("person1")), F.filter("some", lambda person: person > F.col("person1"))))
        low = F.coalesce(F.transform("some", low_bits), low)
        high = F.when(F.col("high").isNotNull(), F.coalesce(F.transform("some", high_bits), high))
    lists = first.select("person1", *slot, low.alias("low"), high.alias("high")).where(F.size("low") > 0)
    if known is not None:
        lists = lists.unionByName(known if shard_filter is None else known.where(shard_filter))
    return lists.repartition(partitions, "person1").select("person1", *slot, "high", F.posexplode("low").alias("pos", "one")) \
        .select("person1", whole_id(F.coalesce(F.get("high", F.col("pos")), high_bits(F.col("person1"))), F.col("one")).alias("person2"), *slot)


def _lanes(most: int) -> tuple[int, int]:
    """Bits of a counter up to ``most``, and how many such counters share a long."""
    return most.bit_length(), 63 // most.bit_length()


def slot_sums(slot: Column, slots: int, most: int = (1 << 31) - 1) -> list[Column]:
    """Aggregates ``_s0, _s1, ...`` that count the rows of every slot, at most ``most``, several slots in each."""
    bits, lanes = _lanes(most)
    one = lambda first: F.when(slot.between(first, first + lanes - 1), F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot - first) * bits))
    return [F.coalesce(F.sum(one(first).otherwise(0)), F.lit(0)).alias(f"_s{first // lanes}") for first in range(0, slots, lanes)]


def slot_count(i: int, most: int = (1 << 31) - 1) -> Column:
    """The rows of slot ``i`` from the columns of :func:`slot_sums`."""
    bits, lanes = _lanes(most)
    return F.shiftright(F.col(f"_s{i // lanes}"), i % lanes * bits).bitwiseAND((1 << bits) - 1)


def common_friend_counts(pair_rows: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Per pair, common friends per slot and in total.

    Scalar counters keep the aggregation a codegen'd hash aggregate, and several
    in a long keep its rows small; they become an array afterwards.  No pair
    shares more friends than the longest list has.
    """
    agg = pair_rows.groupBy("person1", "person2").agg(
        *slot_sums(F.col("slot"), cfg.slots, cfg.max_degree), F.count(F.lit(1)).alias("common_friends")
    )
    return agg.select(
        "person1", "person2",
        F.array(*[slot_count(i, cfg.max_degree) for i in range(cfg.slots)]).alias("slot_counts"),
        "common_friends",
    )


def labelled_friend_counts(pair_rows: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """As :func:`common_friend_counts`, with ``label`` 1.0 where a row without a slot marks the pair as friends, else 0.0.

    Friendships come along with the pairs, so neither has to be dealt out again to be matched.
    """
    counts = pair_rows.groupBy("person1", "person2").agg(
        *slot_sums(F.col("slot"), cfg.slots, cfg.max_degree), F.count("slot").alias("common_friends"),
        F.max(F.col("slot").isNull().cast("double")).alias("label"))
    return counts.where("common_friends > 0").select(
        "person1", "person2", F.array(*[slot_count(i, cfg.max_degree) for i in range(cfg.slots)]).alias("slot_counts"),
        "common_friends", "label")


def common_neighbour_counts(pair_rows: DataFrame) -> DataFrame:
    """Per pair, number of shared groups (friend-only grouping)."""
    return pair_rows.groupBy("person1", "person2").agg(F.count(F.lit(1)).alias("common_friends"))


def filter_candidates(pairs: DataFrame, cfg: MiningConfig = _DEFAULT) -> DataFrame:
    """Pairs with strictly more than ``more_than`` common friends, with their shard."""
    return pairs.where(F.col("common_friends") > cfg.more_than).withColumn(
        "shard", shard_of(F.col("person1"), cfg.shards)
    )


def positive_pairs(clean: DataFrame, core: DataFrame | None = None) -> DataFrame:
    """Known friendships: the smaller id lists a core user with a larger id.

    A friendship listed only by the larger id is not a positive.
    """
    core = core if core is not None else core_users(clean)
    edges = explode_edges(clean).where(F.col("friend_id") > F.col("user_id"))
    listed = edges.join(core.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
    return listed.select(
        F.col("user_id").alias("person1"),
        F.col("friend_id").alias("person2"),
        F.lit(1.0).alias("label"),
    )


def candidate_friendships(clean: DataFrame) -> DataFrame:
    """The rows of :func:`positive_pairs` that can match a candidate.

    Only owners of a list become candidates, so entries need not be compared with
    the core users first; other rows match nothing.
    """
    return explode_edges(clean).where(F.col("friend_id") > F.col("user_id")).select(
        F.col("user_id").alias("person1"), F.col("friend_id").alias("person2"), F.lit(1.0).alias("label"))


def positive_pairs_symmetric(clean: DataFrame) -> DataFrame:
    """Friendships of two core users listed by either side, as unordered pairs."""
    core = core_users(clean)
    edges = explode_edges(clean).join(
        core.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi"
    )
    ordered = edges.select(
        F.least("user_id", "friend_id").alias("person1"),
        F.greatest("user_id", "friend_id").alias("person2"),
    )
    return ordered.distinct().withColumn("label", F.lit(1.0))


def listed_pairs(clean: DataFrame) -> DataFrame:
    """Unordered pairs where either user lists the other, core or not."""
    # An inner generator would check every list for entries first and so clean it twice.
    edges = clean.select("user_id", F.inline_outer("friends")).where("friend_id is not null")
    return edges.select(
        F.least("user_id", "friend_id").alias("person1"),
        F.greatest("user_id", "friend_id").alias("person2"),
    ).distinct()


def one_way_friendships(clean: DataFrame) -> DataFrame:
    """Edges to a core friend whose own clean list does not contain the lister."""
    edges = explode_edges(clean).select("user_id", "friend_id")
    core = core_users(clean).withColumnRenamed("user_id", "friend_id")
    to_core = edges.join(core, "friend_id", "left_semi")
    reverse = edges.select(
        F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")
    )
    one_way = to_core.join(reverse, ["user_id", "friend_id"], "left_anti")
    return one_way.select(
        "user_id", "friend_id", (F.col("user_id") < F.col("friend_id")).alias("listed_by_smaller")
    )


def label_pairs(pairs: DataFrame, positives: DataFrame) -> DataFrame:
    """Candidates with ``label`` 1.0 when already friends, else 0.0."""
    return pairs.join(
        positives.select("person1", "person2", F.col("label").alias("_pos")),
        ["person1", "person2"], "left",
    ).withColumn("label", F.coalesce(F.col("_pos"), F.lit(0.0))).drop("_pos")


def exclude_existing(pairs: DataFrame, positives: DataFrame) -> DataFrame:
    """Pairs that are not already friendships."""
    return pairs.join(positives.select("person1", "person2"), ["person1", "person2"], "left_anti")


def mutual_pairs(pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose users both list each other."""
    edges = explode_edges(clean)
    for one, other in (("person1", "person2"), ("person2", "person1")):
        pairs = pairs.join(edges.select(F.col("user_id").alias(one), F.col("friend_id").alias(other)),
                           ["person1", "person2"], "left_semi")
    return pairs


def friend_circles(clean: DataFrame, components: DataFrame) -> DataFrame:
    """``user_id, circle_id, size`` of every core user; who is in no component (``id, component``) is a circle of one."""
    circles = core_users(clean).join(components.withColumnRenamed("id", "user_id"), "user_id", "left") \
        .select("user_id", F.coalesce("component", "user_id").alias("circle_id"))
    sizes = circles.groupBy("circle_id").agg(F.count(F.lit(1)).alias("size"))
    return circles.join(sizes, "circle_id").select("user_id", "circle_id", "size")
