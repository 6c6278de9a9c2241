"""Remove lines that repeat across a corpus, also when they differ slightly.

1. Lines are normalised (lower case, letters and digits only).  Equal
   normalised lines become one, however short they are.
2. Every line gets a SimHash of ``BLOCKS`` blocks from a sample of its words that
   similar lines share.  Each word votes in one block only, so a changed word
   changes at most two blocks and leaves the others alike.
3. Lines with an equal block, or with a few equal blocks where words are few, meet
   in the order of the block that follows.  Every line is compared with the two
   before it, so comparisons grow with the lines, however many share a block.
4. Where few enough bits of the whole codes differ, the edit similarity of their
   words or of their letters confirms.
5. The first occurrence of every connected group stays.

Everything is a DataFrame expression.  Codes are built within the row, and the
texts of lines are only fetched for pairs that have to be confirmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.operators.components import connected_components
from amity.sources import store

SIMILARITY = 0.9        # 1 - words (or letters) to change, insert or delete / words (or letters) of the longer line
BLOCKS = 8
VOTERS = 16             # words of a line that vote: those with the smallest hashes
LETTERS_IN_A_WORD = 16  # text with longer words on average has no spaces, so its letters count as words
GAPS = r"[^\p{L}\p{M}\p{N}]+"

# Votes are added up in eight lanes of a byte each, so four sums hold those for the 32 bits of a block.
ONES = sum(1 << 8 * lane for lane in range(8))
SUMS = 4
HALF = 5                # this bit of a lane tells whether more than half of the votes are for it
NEAR_BITS = 14          # of the 64 in a sketch; nearly all similar lines differ in fewer bits, most others in more


def document_name() -> Column:
    """Names a document also where ids are null or repeated; equal rows are one document."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("sum"))


def block_code(votes: Column) -> Column:
    """The SimHash of one block: the bits for which more than half of its words vote."""
    code = F.lit(0).cast("long")
    for k in range(SUMS):
        total = F.aggregate(votes, F.lit(0).cast("long"), lambda sums, vote: sums + F.shiftright(vote, k + 3).bitwiseAND(ONES))
        most = total * 2 + (2 ** HALF - 1 - F.size(votes)) * F.lit(ONES)
        code = code.bitwiseOR(F.shiftright(most.bitwiseAND(ONES << HALF), k))
    return F.when(F.size(votes) > 0, code)


def signed_lines(docs: DataFrame) -> DataFrame:
    """Every line of every document: ``doc, line, text, id, n_words, code0, ...``.

    ``id`` is a hash of the normalised line, null without a letter or digit.  The
    codes of blocks without a vote are null.
    """
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    rows = docs.select(document_name().alias("doc"), F.posexplode(lines).alias("line", "text")) \
        .select("*", F.array_remove(F.split(F.lower("text"), GAPS), "").alias("words"))
    units = F.when(F.size("words") * LETTERS_IN_A_WORD < F.length("text"), F.split(F.array_join("words", " "), "")).otherwise(F.col("words"))
    rows = rows.select("doc", "line", "text", F.when(F.size("words") > 0, F.xxhash64("words")).alias("id"), units.alias("words"))
    rows = rows.withColumn("hashes", F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))).drop("words")
    voters_of = lambda b: F.filter("voters", lambda vote: vote.bitwiseAND(BLOCKS - 1) == b)
    rows = rows.select("doc", "line", "text", "id", F.size("hashes").alias("n_words"), F.slice(F.sort_array("hashes"), 1, VOTERS).alias("voters")) \
        .withColumn("codes", F.transform(F.array(*map(voters_of, range(BLOCKS))), block_code))
    return rows.select("doc", "line", "text", "id", "n_words", *[F.get("codes", F.lit(b)).alias(f"code{b}") for b in range(BLOCKS)])


def blocks_needed(words: Column) -> Column:
    """How many blocks tell lines apart: one holds two words of a full sample, and fewer of short lines."""
    return F.when(words >= VOTERS, 1).when(words >= VOTERS // 2, 2).otherwise(3)


def neighbours(signed: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of lines that share blocks, follow each other in the order of the next block and differ in few bits."""
    keys = []
    # Lines with a word more or less can need another number of blocks, so those near the limits meet under both.
    needed = F.array(blocks_needed(F.col("n_words") * 0.95), blocks_needed(F.col("n_words") * 1.05))
    for b in range(BLOCKS):
        following = [F.col(f"code{(b + k) % BLOCKS}") for k in range(4)]
        for width in (1, 2, 3):
            lead = F.xxhash64(F.lit(b), F.lit(width), *following[:width])
            key = F.shiftleft(lead, 24).bitwiseOR(F.xxhash64(following[width]).bitwiseAND((1 << 24) - 1))
            keys.append(F.when(F.array_contains("needed", width) & F.coalesce(*following[:width]).isNotNull(), key))
    sketch = F.lit(0).cast("long")      # eight bits of every block
    for b in range(BLOCKS):
        bits = F.shiftright(F.coalesce(f"code{b}", F.lit(0)), HALF).bitwiseAND(ONES)
        sketch = sketch.bitwiseOR(F.shiftleft(bits, b))
    rows = signed.withColumn("needed", needed).select("id", sketch.alias("sketch"), F.array_compact(F.array(*keys)).alias("keys")) \
        .select("id", "sketch", F.explode("keys").alias("key"))
    near = Window.partitionBy(F.shiftright("key", 24)).orderBy("key", "id")
    ahead = [F.lag(F.struct("id", "sketch"), k).over(near) for k in (1, 2)]
    pairs = rows.select("id", "sketch", F.array(*ahead).alias("ahead")).select("id", "sketch", F.explode("ahead").alias("other")) \
        .where((F.col("other.id") != F.col("id")) & (F.bit_count(F.col("sketch").bitwiseXOR(F.col("other.sketch"))) <= NEAR_BITS))
    return pairs.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def alike(one: str, other: str, similarity: float) -> Column:
    """Whether few enough characters differ."""
    most = F.floor(F.greatest(F.length(one), F.length(other)) * (1 - similarity) + 1e-9).cast("int")
    # The distance is only taken where the lengths allow it.
    return F.when(F.abs(F.length(one) - F.length(other)) <= most, F.call_function("levenshtein", F.col(one), F.col(other), most) >= 0).otherwise(False)


def similar_lines(lines: DataFrame, signed: DataFrame, work: str, similarity: float) -> DataFrame:
    """Links ``a, b`` between lines that differ in few enough words or letters."""
    # Of shorter lines not a single letter may differ.
    pairs = store.store_table(neighbours(signed.where(F.col("length") * (1 - similarity) > 1 - 1e-9)), f"{work}/pairs")
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = lines.select("id", "text").join(wanted, "id", "left_semi").dropDuplicates(["id"])
    letters = F.btrim(F.regexp_replace(F.lower("text"), GAPS, " "))
    sign = lambda word: F.concat(*[F.char(F.shiftright(F.xxhash64(word), k).bitwiseAND(127)) for k in (0, 7)])      # two characters for each word
    texts = texts.select("id", letters.alias("letters")).withColumn("words", F.array_join(F.transform(F.split("letters", " "), sign), ""))
    texts = store.store_table(texts, f"{work}/texts")
    both = pairs.join(texts.toDF("a", "a_letters", "a_words"), "a").join(texts.toDF("b", "b_letters", "b_words"), "b")
    return both.where(alike("a_words", "b_words", similarity) | alike("a_letters", "b_letters", similarity)).select("a", "b")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every line that has a like one elsewhere.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc``
    (a struct of ``doc_id`` and a checksum of the text)``, line`` (from 0)``,
    first`` (``doc`` and ``line`` of the occurrence that stays) and ``kept``.
    Null and empty texts have no lines.  Equal rows count as one document.
    """
    work = store.new_workspace(docs.sparkSession, "lines")
    signed_lines(docs).write.option("compression", "zstd").parquet(f"{work}/lines")     # whole texts, so worth packing well
    # Lines without letters go only now: a condition before would make Spark normalise every line twice.
    lines = docs.sparkSession.read.parquet(f"{work}/lines").where("id is not null")
    codes = [f"code{b}" for b in range(BLOCKS)]
    signed = lines.select("id", "n_words", F.length("text").alias("length"), *codes).groupBy("id") \
        .agg(F.count("*").alias("n"), *[F.max(c).alias(c) for c in ("n_words", "length", *codes)])
    signed = store.store_table(signed, f"{work}/signed")
    groups = connected_components(similar_lines(lines, signed, work, similarity))
    many = signed.where("n > 1").select("id").join(groups, "id", "full").select("id", F.coalesce("component", "id").alias("group"))
    places = store.store_table(lines.select("id", F.struct("doc", "line").alias("place")).join(many, "id").select("group", "place"), f"{work}/places")
    firsts = places.groupBy("group").agg(F.min("place").alias("first"))
    return places.join(firsts, "group").select("place.doc", "place.line", "first", (F.col("place") == F.col("first")).alias("kept"))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents without lines that stay elsewhere, with their own columns.

    ``n_chars``, where present, follows the new text.  Documents of which no
    text is left are dropped; null and empty texts stay as they are.
    """
    gone = repeated_lines(docs, similarity).where("not kept").groupBy("doc").agg(F.collect_set("line").alias("gone"))
    gone = store.store_table(gone, store.new_workspace(docs.sparkSession, "removed-lines"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")) \
        .withColumn("doc", F.struct(F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("row.text").cast("string")).alias("sum")))
    left = F.filter(F.split(F.col("row.text").cast("string"), "\n"), lambda _, i: ~F.array_contains("gone", i))
    rows = rows.join(gone, "doc", "left").withColumn("text", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.where(F.col("gone").isNull() | (F.btrim("text") != "")) \
        .select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
