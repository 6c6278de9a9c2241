"""Explicit schemas of the input tables and of the text uploads."""

from pyspark.sql import types as T

FRIEND_ENTRY = T.StructType([
    T.StructField("friend_id", T.LongType()),
    T.StructField("mask", T.LongType()),
])

FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friends", T.ArrayType(FRIEND_ENTRY)),
])

# The ten profile attributes, in upload order after the user id.
PROFILE_ATTRIBUTES = [
    "age", "acc_create", "sex", "country", "location", "region",
    "age_class", "create_class", "create_year", "birth_year",
]

PROFILES = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(name, T.LongType()) for name in PROFILE_ATTRIBUTES]
)

HELD_OUT_LINKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("friend_id", T.LongType()),
])

FRIEND_LIST_UPDATES = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("uploaded_at", T.LongType()),
    T.StructField("friends", T.ArrayType(FRIEND_ENTRY)),
])
