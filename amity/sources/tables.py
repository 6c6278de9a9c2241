"""Readers of the three input tables, with explicit schemas and null checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity import schemas
from amity.functions import require_not_null


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_friend_lists(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded friend lists as ``user_id, friends array<struct<friend_id, mask>>``.

    The job fails on a null ``user_id`` or a null ``friend_id``; a null mask is
    allowed here and becomes 0 when the lists are cleaned.
    """
    raw = spark.read.schema(schemas.FRIEND_LISTS).parquet(path)
    return raw.select(
        require_not_null(F.col("user_id"), "friend_lists: null user_id").alias("user_id"),
        F.transform(
            F.coalesce(F.col("friends"), F.array().cast(schemas.FRIEND_LISTS["friends"].dataType)),
            lambda e: F.struct(
                require_not_null(e["friend_id"], "friend_lists: null friend_id").alias("friend_id"),
                e["mask"].alias("mask"),
            ),
        ).alias("friends"),
    )


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profile rows with the eleven integer columns; fails on a null ``user_id``."""
    raw = spark.read.schema(schemas.PROFILES).parquet(path)
    return raw.select(
        require_not_null(F.col("user_id"), "profiles: null user_id").alias("user_id"),
        *schemas.PROFILE_ATTRIBUTES,
    )


def read_held_out_links(spark: SparkSession, path: str) -> DataFrame:
    """Hidden friendships ``(user_id, friend_id)`` used to judge recommendations."""
    return spark.read.schema(schemas.HELD_OUT_LINKS).parquet(path)


def friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_friend_lists(spark, table_path(data_dir, "friend_lists"))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_profiles(spark, table_path(data_dir, "profiles"))


def held_out_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_held_out_links(spark, table_path(data_dir, "held_out_links"))


def friend_list_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later uploads of whole lists, as a stream.

    The pattern matches the one table; a stream of files takes a folder or a
    pattern, but not the path of a single file.
    """
    return spark.readStream.schema(schemas.FRIEND_LIST_UPDATES).parquet(table_path(data_dir, "friend_list_update[s]"))
