"""Score documents by a subword lattice.

A word can be put together from vocabulary pieces in many ways.  Its
probability is the sum over all of them, found by a forward recursion over its
bytes in log space.  The vocabulary is an existing byte-level one; the weight
of each piece comes from how often training documents use it.  A document's
probability is that of its lower-cased words, one after another, and an end.

Words are scored once for the corpus, not once for each place where they stand.
The most frequent words, a fixed number that every task can hold, are looked up
while texts are read; only the others go through a join.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.tokens import load_encoding
from amity.llm.words import SpanHashes, binary_column, split_words, text_slices
from amity.sources import store

FREQUENT_WORDS = 200_000
HELD = 2_000_000            # distinct words a task gathers before it hands on their counts
BLOCK_BYTES = 1 << 18
SMOOTHING = 0.5


def held_out_fifth(doc_id: Column) -> Column:
    """Documents kept out of training: one fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their counts in training texts, gathered over many texts."""
    keys, counts, texts = [], [], []    # counts: in training texts, everywhere

    def hand_on():
        every, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = [np.bincount(which, n).astype(np.int64) for n in np.concatenate(counts, 1)]
        words = pa.chunked_array(texts).combine_chunks().take(pa.array(first))
        table = pa.table({"key": pa.array(every.view(np.int64)), "word": words, "n": pa.array(total[0]), "everywhere": pa.array(total[1])})
        return table.to_batches(20_000)

    for batch in batches:
        for part in text_slices(batch):
            words = split_words(part.column("text"))
            if not len(words.start):
                continue
            key, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            training = np.repeat(~part.column("held_out").to_numpy(False), words.counts)
            keys.append(key)
            counts.append(np.stack([np.bincount(which, training, len(key)), np.bincount(which, minlength=len(key))]))
            start, size = words.start[first], (words.end - words.start)[first]
            at = np.concatenate([[0], np.cumsum(size)])
            body = words.data[np.repeat(start - at[:-1], size) + np.arange(at[-1])]
            upper = (body >= 65) & (body <= 90)
            texts.append(binary_column(np.where(upper, body + 32, body).astype(np.uint8), at).cast(pa.string()))
            if sum(map(len, keys)) > HELD:
                yield from hand_on()
                keys, counts, texts = [], [], []
    if keys:
        yield from hand_on()


def _piece_counts(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_file)
        totals = np.zeros(encoding.max_token_value + 1, np.int64)
        for batch in batches:
            found = [array("I", encoding.encode_ordinary(" " + w)) for w in batch.column("word").to_pylist()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.frombuffer(b"".join(found), np.uint32)
            totals += np.bincount(ids, np.repeat(batch.column("n").to_numpy(), sizes), len(totals)).astype(np.int64)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["id", "n"])
    return count


class Lattice:
    """Log10 probability of words, summed over all ways to build them from weighted pieces."""

    def __init__(self, pieces: dict[bytes, float]):
        texts = list(pieces)
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        hashes = SpanHashes(np.frombuffer(b"".join(texts), np.uint8))(at[:-1], at[1:])
        order = np.argsort(hashes)
        self.hashes, self.logs = hashes[order], np.array([pieces[t] for t in texts])[order]
        self.sizes = np.unique([len(t) for t in texts])

    def score(self, words: list[str]) -> np.ndarray:
        texts = [b" " + w.encode() for w in words]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        out = np.zeros(len(texts))
        # Words of like length side by side; a step of the recursion serves them all.
        like = np.ceil(np.log2(np.maximum(lengths, 8)) * 2)
        for c in np.unique(like):
            rows = np.flatnonzero(like == c)
            together = max(1, BLOCK_BYTES // int(lengths[rows].max()))
            for a in range(0, len(rows), together):
                some = rows[a: a + together]
                out[some] = self._forward([texts[i] for i in some], lengths[some])
        return out

    def _forward(self, texts: list[bytes], lengths: np.ndarray) -> np.ndarray:
        width = int(lengths.max())
        spans = SpanHashes(np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8))
        begin = np.arange(len(texts)) * width
        total = np.full((width + 1, len(texts)), -np.inf)
        total[0] = 0
        for end in range(1, width + 1):
            sizes = self.sizes[self.sizes <= end]
            keys = spans(begin + end - sizes[:, None], np.broadcast_to(begin + end, (len(sizes), len(texts))))
            at = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
            steps = np.where(self.hashes[at] == keys, self.logs[at] + total[end - sizes], -np.inf)
            best = np.maximum(steps.max(0), -1e300)     # finite also where no piece fits
            with np.errstate(divide="ignore"):
                total[end] = best + np.log10(np.sum(10.0 ** (steps - best), 0))
        return total[lengths, np.arange(len(texts))]


def _score_words(pieces: dict[bytes, float], tokens: float, distinct: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            known = batch.column("n").to_numpy()
            base = np.log10((known + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array((known > 0).astype(np.int64)), batch.column("everywhere"), pa.array(base),
                 pa.array(lattice.score(batch.column("word").to_pylist()))],
                names=["key", "known", "everywhere", "base", "score"])
    return score


def _look_up(frequent: pa.Table):
    """Sums over the frequent words of each document, and the keys of its other words."""
    order = np.argsort(frequent.column("key").to_numpy().view(np.uint64))
    keys = frequent.column("key").to_numpy().view(np.uint64)[order]
    values = np.stack([frequent.column(c).to_numpy().astype(np.float64)[order] for c in ("known", "base", "score")] + [np.ones(len(keys))])
    keys, values = np.append(keys, np.uint64(0)), np.append(values, np.zeros((4, 1)), 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                found = words.hashes()
                at = np.searchsorted(keys[:-1], found)
                at = np.where(keys[at] == found, at, len(keys) - 1)
                of = np.repeat(np.arange(part.num_rows), words.counts)
                sums = [np.bincount(of, v[at], part.num_rows) for v in values]
                rare = at == len(keys) - 1
                ends = np.concatenate([[0], np.cumsum(np.bincount(of[rare], minlength=part.num_rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(part.num_rows)), part.column("doc_id"), part.column("held_out"),
                     pa.array(words.counts.astype(np.int64)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found[rare].view(np.int64)))],
                    names=["row", "doc_id", "held_out", "n_words", "known", "base", "score", "rare"])
                row += part.num_rows
    return look_up


def score_documents(docs: DataFrame, tokenizer_file: str, held_out: Column | None = None) -> DataFrame:
    """Log10 probability of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored and repeated rows
    are scored each.  ``held_out`` marks documents to keep out of training (by
    default :func:`held_out_fifth`).  Returns ``doc_id, held_out, n_tokens``
    (words and one end)``, n_known`` (tokens met in training)``, train_tokens,
    base_score`` (smoothed word frequencies) and ``score`` (the lattice).  A
    null or empty text is an end alone.
    """
    spark = docs.sparkSession
    work = store.new_workspace(spark, "likelihood")
    held_out = held_out_fifth(F.col("doc_id")) if held_out is None else held_out
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    words = store.store_table(
        docs.mapInArrow(_count_words, "key long, word string, n long, everywhere long")
        .groupBy("key", "word").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere")), f"{work}/words")
    ends = docs.where(~F.col("held_out")).count()
    known = words.where("n > 0")
    seen = known.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct = seen.n + ends, seen.distinct + (ends > 0)

    used = known.mapInArrow(_piece_counts(tokenizer_file), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    encoding = load_encoding(tokenizer_file)
    counts = {bytes([b]): 0 for b in range(256)} | {encoding.decode_single_token_bytes(r.id): r.n for r in used}
    total = np.log10(sum(counts.values()) + ends + SMOOTHING * (len(counts) + 1))
    pieces = {piece: np.log10(n + SMOOTHING) - total for piece, n in counts.items()}
    end_base = float(np.log10((ends + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1))))
    end_score = float(np.log10(ends + SMOOTHING) - total)

    scored = store.store_table(
        words.mapInArrow(_score_words(pieces, tokens, distinct), "key long, known long, everywhere long, base double, score double"),
        f"{work}/scores")
    frequent = scored.orderBy(F.desc("everywhere"), "key").limit(FREQUENT_WORDS).toArrow()
    found = store.store_table(docs.mapInArrow(
        _look_up(frequent),
        "row long, doc_id long, held_out boolean, n_words long, known long, base double, score double, rare array<long>"), f"{work}/documents")
    sums = ("known", "base", "score")
    rest = found.select("row", F.explode("rare").alias("key")).join(scored.select("key", *sums), "key") \
        .groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in sums])
    both = lambda c: F.col(c) + F.coalesce(F.col(f"rare_{c}"), F.lit(0))
    return found.join(rest, "row", "left").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), (both("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (both("base") + end_base).alias("base_score"),
        (both("score") + end_score).alias("score"))
