"""Intermediate and final tables: workspace folders, progress log, sharded pair counts,
example text files and the gzip recommendation export.

Every written table doubles as a lineage cut: later stages read it back
instead of recomputing the mining plan, so a lost executor only repeats work
since the last written table.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_COUNTS_SCHEMA = "person1 bigint, person2 bigint, slot_counts array<bigint>, common_friends bigint, shard int"

PROGRESS_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("part", T.IntegerType()),
])


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name a folder every executor can reach.  In
    local mode, where the one machine is the whole cluster, an unset folder is
    replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/amity/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def _filesystem(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p))


def done_parts(spark: SparkSession, work: str, stage: str) -> set[int]:
    """Parts of ``stage`` recorded as finished in the workspace's progress log."""
    path = f"{work}/_progress"
    if not exists(spark, path):
        return set()
    rows = spark.read.schema(PROGRESS_SCHEMA).parquet(path).where(F.col("stage") == stage) \
        .select("part").distinct().collect()
    return {r["part"] for r in rows}


def mark_done(spark: SparkSession, work: str, stage: str, parts: list[int]) -> None:
    """Append finished parts of ``stage`` to the progress log (one small file per call)."""
    rows = [(stage, int(p)) for p in parts]
    spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{work}/_progress"
    )


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet (replacing it) and return what is read back."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_pair_counts(pairs: DataFrame, path: str) -> None:
    """Write candidates into one folder per shard, replacing only the shards present.

    Dynamic partition overwrite makes a rerun of some shards replace exactly
    those shards; the commit protocol stages files, so a failed run leaves no
    partial shard folder behind.  Rebalancing keeps the files of a shard few and
    still splits a large shard over several tasks.
    """
    (pairs.hint("rebalance", "shard")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("shard")
     .parquet(path))


def read_pair_counts(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """Candidates of the chosen shards (all when ``only`` is empty), pruned by partition."""
    df = spark.read.schema(PAIR_COUNTS_SCHEMA).parquet(path)    # without candidates there is no file to tell the columns
    if only:
        df = df.where(F.col("shard").isin([int(s) for s in only]))
    return df


def read_labelled_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """Candidates of all shards of a mining run, with the ``label`` that tells known friendships."""
    return spark.read.schema(f"{PAIR_COUNTS_SCHEMA}, label double").parquet(path)


def write_examples_text(examples: DataFrame, path: str) -> None:
    """Write ``label f0 f1 ...`` lines, each value a decimal double, separated by spaces."""
    line = F.concat_ws(
        " ",
        F.col("label").cast("double").cast("string"),
        F.array_join(F.transform("features", lambda x: x.cast("double").cast("string")), " "),
    )
    examples.select(line.alias("value")).write.mode("overwrite").text(path)


def read_examples_text(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read example lines back; the job fails on a line without ``width`` fields."""
    parts = F.split(F.trim(F.col("value")), " ")
    checked = F.when(
        F.size(parts) != width,
        F.raise_error(F.concat(F.lit(f"example line without {width} fields: "), F.col("value"))),
    ).otherwise(parts)
    values = F.transform(checked, lambda x: x.cast("double"))
    return spark.read.text(path).select(
        values[0].alias("label"), F.slice(values, 2, width - 1).alias("features")
    )


def export_lines(lines: DataFrame, out_dir: str, single_file: bool = False) -> str:
    """Write recommendation lines as gzip text into a new version folder of ``out_dir``.

    Each export goes to its own ``version=<utc time>-<id>`` folder and becomes
    visible only when its ``_SUCCESS`` marker is committed, which replaces the
    previous export atomically for readers that use :func:`latest_export`.
    Earlier versions are left for the operator to prune.  With
    ``single_file`` the output is one file ordered by user id.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = f"{out_dir.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    data = lines
    if single_file:
        data = lines.repartition(1).sortWithinPartitions("user_id")
    data.select("line").write.option("compression", "gzip").text(target)
    return target


def latest_export(spark: SparkSession, out_dir: str) -> str | None:
    """The newest committed export folder under ``out_dir``, or None."""
    fs, pattern = _filesystem(spark, f"{out_dir.rstrip('/')}/version=*/_SUCCESS")
    found = fs.globStatus(pattern)
    if not found:
        return None
    versions = sorted(str(s.getPath().getParent().toString()) for s in found)
    return versions[-1]


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    path = latest_export(spark, out_dir)
    if path is None:
        raise FileNotFoundError(f"no committed export under {out_dir}")
    return spark.read.text(path).select(F.col("value").alias("line"))
