"""Format reply trees as chat conversations for training.

1. Every message learns where its path from the root leads and what it scores:
   each round joins the table with itself and doubles the part that is known.
2. The leaves of each tree are ranked by the mean score of their paths.
3. The same rounds backwards unfold the best paths into their messages.
4. Every message becomes one piece of text with its turn marked.  The pieces of a
   path in order are one conversation.

A tree may hold a large part of all messages: joins deal out single messages,
and no path has to fit one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.ordering import fold_groups, in_order, with_previous
from amity.sources import store

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put a backslash into every ``<|``, so that no text holds a control string; ``unescaped`` takes it out."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped_role(role: Column) -> Column:
    """Roles also stay on one line."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def conversation_trees(conversations: DataFrame) -> DataFrame:
    """Reply trees ``tree_id, message_id, parent_id, role, text, score`` of conversations whose turns answer each other in order.

    Takes ``conv_id, turn, role, text``.  Turns with the same number follow each other in a fixed order.
    """
    work = store.new_workspace(conversations.sparkSession, "conversation-trees")
    turns = conversations.select(F.col("conv_id").cast("long").alias("tree_id"), "turn", "role", "text") \
        .withColumn("tie", F.sha2(F.to_json(F.struct("role", "text")), 256))
    return with_previous(in_order(turns, ["tree_id", "turn", "tie"], f"{work}/turns")) \
        .select("tree_id", F.col("at").alias("message_id"), F.col("before").alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, branches: int, work: str) -> DataFrame:
    """``tree_id, branch, message_id, place`` of the messages on the best paths of each tree."""
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    known = nodes.join(parents, ["tree_id", "parent_id"], "left").select("tree_id", "message_id", "up", "total", F.lit(1).cast("long").alias("n"))
    known = store.store_table(known, f"{work}/known-0")
    n_messages, hops = known.count(), []
    leaves = known.join(known.select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    while not known.where("up is not null").isEmpty() and 2 ** len(hops) <= n_messages:
        hops.append(known.where("up is not null").select("tree_id", "message_id", "up"))
        further = known.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("n").alias("more_n"))
        known = store.store_table(
            known.join(further, ["tree_id", "up"], "left").select(
                "tree_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("n") + F.coalesce("more_n", F.lit(0))).alias("n")), f"{work}/known-{len(hops)}")
    # What still leads on after that many rounds runs in a circle and has no root.
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("n")).desc(), "message_id"))
    ends = known.where("up is null").join(leaves, ["tree_id", "message_id"], "left_semi").withColumn("branch", rank).where(F.col("branch") <= branches)
    path = ends.select("tree_id", "branch", "message_id", (F.col("n") - 1).alias("place"))
    for step in reversed(range(len(hops))):
        above = path.join(hops[step], ["tree_id", "message_id"]).select("tree_id", "branch", F.col("up").alias("message_id"), (F.col("place") - 2 ** step).alias("place"))
        path = store.store_table(path.union(above), f"{work}/path-{step}")
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of every reply tree as conversations, in pieces of one turn.

    Takes ``tree_id, message_id, parent_id, role, text, score``; other columns
    are ignored.  Returns ``tree_id, branch`` (from 1, the best)``, place`` (from
    0)``, formatted, loss_start, loss_end``: the part of ``formatted`` to learn
    from, null for other roles.  Paths score the mean of their messages; ties go to
    the leaf with the smaller id.

    Null roles and texts count as empty, null scores as 0.  A message whose parent
    isn't in its tree is a root.  Of several rows with the same ids one counts.
    Messages without a tree or an id are left out, and so are those that answer
    each other in a circle.  An empty table gives an empty result.
    """
    work = store.new_workspace(messages.sparkSession, "chat-format")
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = messages.where("tree_id is not null and message_id is not null") \
        .select("tree_id", "message_id", "parent_id", "score", text("role").alias("role"), text("text").alias("text"))
    rows = store.store_table(rows.dropDuplicates(["tree_id", "message_id"]), f"{work}/messages")
    head = F.concat(F.lit(TURN_START), escaped_role(F.col("role")), F.lit("\n"))
    parts = rows.select("tree_id", "message_id", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    learned = lambda at: F.when(F.col("role") == LEARNED_ROLE, at)
    return best_paths(rows, branches, work).join(parts, ["tree_id", "message_id"]).select(
        "tree_id", "branch", "place", F.concat("head", "body", F.lit(TURN_END + "\n")).alias("formatted"),
        learned(F.length("head")).alias("loss_start"), learned(F.length("head") + F.length("body")).alias("loss_end"))


def read_turns(pieces: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted conversation that comes in pieces cut anywhere."""
    held = ""
    for piece in pieces:
        held += piece
        while (end := held.find(TURN_END + "\n")) >= 0:
            role, _, text = held[len(TURN_START):end].partition("\n")
            yield unescaped_role(role), unescaped(text)
            held = held[end + len(TURN_END) + 1:]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What stands in the best conversation of every tree, read back from the formatted pieces, to compare runs.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` the texts to learn from.
    """

    def digest(rows: Iterator[dict]) -> dict:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        found = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

        def pieces() -> Iterator[str]:
            for row in rows:
                found["formatted_chars"] += len(row["formatted"])
                if row["loss_start"] is not None:
                    learned = unescaped(row["formatted"][row["loss_start"]:row["loss_end"]])
                    found["loss_chars"] += len(learned)
                    loss.update(learned.encode())
                yield row["formatted"]

        for role, text in read_turns(pieces()):
            found["n_turns"] += 1
            turns.update(f"{role}\n{text}\n".encode())
        return found | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    return fold_groups(formatted.where("branch = 1"), "tree_id", "place", digest,
                       "tree_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
