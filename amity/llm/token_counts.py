"""Count the tokens of every document in flat token files.

Such a file is nothing but token ids of a fixed width, with an end id after
each document and no index.  Tasks read blocks of it and search them for the
end id.  A document may begin in an earlier block: running totals over the
blocks of a file, one row for each block, tell where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.sources import store

BLOCK_TOKENS = 4 << 20


def token_blocks(spark: SparkSession, path: str, width: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks ``path, block, begin, tokens`` of all files under ``path``; no content is read."""
    files = spark.read.format("binaryFile").load(path).select("path", F.floor(F.col("length") / width).alias("all"))
    blocks = files.select("path", "all", F.explode(F.sequence(F.lit(0), F.floor((F.col("all") - 1) / block_tokens))).alias("block")) \
        .where("all > 0")
    begin = F.col("block") * block_tokens
    return blocks.select("path", "block", begin.alias("begin"), F.least(F.col("all") - begin, F.lit(block_tokens)).alias("tokens"))


def document_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of all token files under ``path``.

    Returns ``path, document`` (from 0 in each file)``, start`` (first token)``,
    n_tokens`` (without the end id) and ``ended``, false for tokens after a
    file's last end id.  ``width`` is the number of bytes of an id (little
    endian).  Empty files have no documents.
    """
    kind = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, name = fs.FileSystem.from_uri(row["path"].replace("file:/", "file:///", 1) if row["path"][5:8] != "///" else row["path"])
                with files.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(row["tokens"] * width, row["begin"] * width), kind)
                ends = row["begin"] + np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_pylist([{**row, "ends": ends}], pa.schema([
                    ("path", pa.string()), ("block", pa.int64()), ("begin", pa.int64()), ("tokens", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    work = store.new_workspace(spark, "token-counts")
    blocks = token_blocks(spark, path, width, block_tokens)
    found = store.store_table(
        blocks.repartition(max(1, blocks.count())).mapInArrow(search, "path string, block long, begin long, tokens long, ends array<long>"),
        f"{work}/ends")
    in_file = Window.partitionBy("path").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("path", "block", (F.col("begin") + F.col("tokens")).alias("stop"),
                            F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")) \
        .select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
                (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open"),
                F.when(F.lead("block").over(in_file).isNull(), F.col("stop")).alias("file_end"))
    joined = found.join(stitched, ["path", "block"])
    # The last block also closes what no end id closes.
    rest = F.when(F.col("file_end") > F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("open")), F.array("file_end"))
    closed = F.transform("ends", lambda end, i: F.struct(
        (F.col("documents") + i).alias("document"), F.when(i == 0, F.col("open")).otherwise(F.get("ends", i - 1) + 1).alias("start"),
        end.alias("end"), F.lit(True).alias("ended")))
    left = F.transform(F.coalesce(rest, F.array().cast("array<bigint>")), lambda end: F.struct(
        (F.col("documents") + F.size("ends")).alias("document"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("open")).alias("start"), end.alias("end"), F.lit(False).alias("ended")))
    return joined.select("path", F.explode(F.concat(closed, left)).alias("d")) \
        .select("path", "d.document", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"), "d.ended")
