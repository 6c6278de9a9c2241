"""Feature layouts and ML vectors.

Two layouts are used:

* wide (33): ``slot_0..slot_19``, ``common_friends``, then the twelve profile
  features -- for the forest and the logistic model;
* compact (13): ``common_friends`` then the twelve profile features -- for boosting.

The equality flags are two-valued categories.  They are marked as nominal
attributes in the vector metadata, so tree learners split them as categories
without a ``VectorIndexer`` (which would also turn rare count values into
categories).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators.profiles import PROFILE_FEATURES

SLOTS = 20
WIDE_FEATURES = [f"slot_{i}" for i in range(SLOTS)] + ["common_friends"] + PROFILE_FEATURES
COMPACT_FEATURES = ["common_friends"] + PROFILE_FEATURES


def _is_flag(name: str) -> bool:
    return name.startswith("same_")


def categorical_indices(layout: list[str]) -> list[int]:
    return [i for i, name in enumerate(layout) if _is_flag(name)]


def _feature_column(name: str) -> Column:
    if name.startswith("slot_"):
        return F.col("slot_counts")[int(name.split("_")[1])].cast("double")
    return F.col(name).cast("double")


def feature_array(layout: list[str]) -> Column:
    """The layout's features as one ``array<double>`` column."""
    return F.array(*[_feature_column(n) for n in layout])


def vector_metadata(layout: list[str]) -> dict:
    """ML attribute metadata: numeric features and two-valued nominal flags."""
    numeric = [{"idx": i, "name": n} for i, n in enumerate(layout) if not _is_flag(n)]
    nominal = [
        {"idx": i, "name": n, "vals": ["0", "1"]} for i, n in enumerate(layout) if _is_flag(n)
    ]
    return {"ml_attr": {"attrs": {"numeric": numeric, "nominal": nominal},
                        "num_attrs": len(layout)}}


def to_vector(df: DataFrame, array_col: str, layout: list[str], out: str = "features") -> DataFrame:
    """Convert an ``array<double>`` feature column to an ML vector with layout metadata."""
    return df.withColumn(out, array_to_vector(F.col(array_col))).withMetadata(
        out, vector_metadata(layout)
    )
