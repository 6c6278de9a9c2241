"""Corpus queries: each applies one operator to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import likelihood, lines, mixing, near_duplicates, neighbours, packing, passages, personal_data, quality, whitening
from amity.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one document kept of each."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, to judge the search and to browse the table."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` is a digest of the e-mail, IP, card and phone spans, to compare runs.
    """
    found = personal_data.personal_data(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    return found.select("doc_id", *map(count, personal_data.KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the basic bounds, and whether the quality rules keep it."""
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.measured(documents(spark, data_dir)).select(
        F.col("row.doc_id").alias("doc_id"), *[q[c].alias(c) for c in counts], failed.alias("base_failed"),
        (~failed & quality.keeps()).alias("kept"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that have a like one elsewhere, and the occurrence that stays."""
    found = lines.repeated_lines(documents(spark, data_dir))
    return found.select(F.col("doc.doc_id").alias("doc_id"), "line", F.col("first.doc.doc_id").alias("first_doc_id"),
                        F.col("first.line").alias("first_line"), "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix_copies(documents(spark, data_dir).select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return passages.repeated_passages(documents(spark, data_dir))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and under the subword lattice."""
    return likelihood.score_documents(documents(spark, data_dir), tokenizer_file())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight uncorrelated components of every vector, in steps of 1/1024 so that sums are exact.

    ``deviation`` is the squared distance from the mean times the squared number of rows, to compare runs.
    """
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    steps = F.when(whitening.sound(F.col("embedding")), F.transform("embedding", lambda c: F.floor(1024 * c).cast("long") + 100_000))
    found = whitening.whiten_vectors(vectors.select("vec_id", steps.alias("steps"), steps.alias("vector")), "vector")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return spark.createDataFrame([], columns)
    sums = found.rows.select(F.posexplode("steps")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n = sums[0].n
    distance = F.aggregate(F.zip_with("steps", F.lit([r["sum"] for r in sums]), lambda x, s: n * x - s), F.lit(0).cast("long"), lambda a, d: a + d * d)
    each = found.rows.select("vec_id", distance.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(F.lit(found.explained.tolist()), F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
