"""Profile operators: one row per user, conflict report, pair attributes and pair features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.schemas import PROFILE_ATTRIBUTES

# Feature names of the twelve profile features, in model order.
PROFILE_FEATURES = [
    "age_diff", "same_sex", "same_country", "same_location", "same_region",
    "acc_create_diff", "same_age_class", "same_create_class", "same_acc_create",
    "same_age", "same_create_year", "same_birth_year",
]

# Attribute compared by each equality flag.
FLAG_ATTRIBUTE = {
    "same_sex": "sex", "same_country": "country", "same_location": "location",
    "same_region": "region", "same_age_class": "age_class", "same_create_class": "create_class",
    "same_acc_create": "acc_create", "same_age": "age", "same_create_year": "create_year",
    "same_birth_year": "birth_year",
}


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user: the largest attribute tuple wins, null location/region become 0.

    ``max(struct(...))`` compares field by field with null below every number,
    and aggregates map-side, so repeated ids cannot fan out later joins.
    """
    best = profiles.groupBy("user_id").agg(
        F.max(F.struct(*PROFILE_ATTRIBUTES)).alias("_p")
    )
    cols = [F.col(f"_p.{a}").alias(a) for a in PROFILE_ATTRIBUTES]
    out = best.select("user_id", *cols)
    return out.withColumn("location", F.coalesce("location", F.lit(0).cast("bigint"))).withColumn(
        "region", F.coalesce("region", F.lit(0).cast("bigint"))
    )


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Users with at least two distinct profile rows and the attributes that differ.

    A null counts as a value of its own: an attribute differs when its smallest
    and largest value do, or when only some rows have one.
    """
    per_user = profiles.distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.struct(F.min(a).alias("least"), F.max(a).alias("most"), F.count(a).alias("known")).alias(f"_{a}")
          for a in PROFILE_ATTRIBUTES],
    )

    def differs(a: str) -> Column:
        return (F.col(f"_{a}.least") != F.col(f"_{a}.most")) | F.col(f"_{a}.known").between(1, F.col("rows") - 1)

    differing = F.filter(
        F.array(*[F.when(differs(a), F.lit(a)) for a in sorted(PROFILE_ATTRIBUTES)]),
        lambda x: x.isNotNull(),
    )
    return per_user.where(F.col("rows") > 1).select(
        "user_id", "rows", differing.alias("differing")
    )


def attach_profiles(pairs: DataFrame, clean: DataFrame) -> DataFrame:
    """Both ends' attributes, all ten 0 for a user without a clean profile.

    Two left joins on the user id; the join strategy (broadcast or shuffle) is
    Catalyst's, from the size of the profile table.
    """
    def side(n: int) -> DataFrame:
        return clean.select(
            F.col("user_id").alias(f"person{n}"),
            *[F.col(a).alias(f"{a}{n}") for a in PROFILE_ATTRIBUTES],
            F.lit(True).alias(f"profiled{n}"),
        )

    joined = pairs.join(side(1), "person1", "left").join(side(2), "person2", "left")
    zero = F.lit(0).cast("bigint")
    filled = [
        F.coalesce(F.col(f"{a}{n}"), zero).alias(f"{a}{n}")
        for n in (1, 2) for a in PROFILE_ATTRIBUTES
    ]
    flags = [F.coalesce(F.col(f"profiled{n}"), F.lit(False)).alias(f"profiled{n}") for n in (1, 2)]
    keep = [c for c in pairs.columns if c not in ("person1", "person2")]
    return joined.select("person1", "person2", *keep, *filled, *flags)


def pair_features(with_profiles: DataFrame) -> DataFrame:
    """Two absolute differences and ten equality flags, all doubles."""
    exprs = {}
    exprs["age_diff"] = F.abs(F.col("age1") - F.col("age2")).cast("double")
    exprs["acc_create_diff"] = F.abs(F.col("acc_create1") - F.col("acc_create2")).cast("double")
    for flag, attr in FLAG_ATTRIBUTE.items():
        exprs[flag] = (F.col(f"{attr}1") == F.col(f"{attr}2")).cast("double")
    keep = [
        c for c in with_profiles.columns
        if c not in ("person1", "person2") and not any(
            c == f"{a}{n}" for a in PROFILE_ATTRIBUTES for n in (1, 2)
        ) and c not in ("profiled1", "profiled2")
    ]
    return with_profiles.select(
        "person1", "person2", *keep, *[exprs[name].alias(name) for name in PROFILE_FEATURES]
    )
