"""Column expressions: slots, shards, target users, validation and NDCG terms.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_slot(mask: Column, slots: int = 20) -> Column:
    """Relationship slot of a mask: 0 for masks <= 0, else floor(ln(mask)) capped at slots-1.

    The natural logarithm makes masks 0-2 slot 0, 3-7 slot 1, 8-20 slot 2 and so on.
    """
    return (
        F.when(mask <= 0, F.lit(0))
        .otherwise(F.least(F.floor(F.ln(mask)), F.lit(slots - 1)))
        .cast("int")
    )


def shard_of(person: Column, shards: int = 107) -> Column:
    """Shard number of a pair, taken from its smaller id."""
    return F.pmod(person, F.lit(shards)).cast("int")


def is_target(user: Column, modulus: int = 11, remainder: int = 7) -> Column:
    """True for users who receive recommendations."""
    return F.pmod(user, F.lit(modulus)) == remainder


def require_not_null(c: Column, message: str) -> Column:
    """Pass the value through, failing the job when it is null."""
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


def discount(rank: Column) -> Column:
    """NDCG position discount 1 / log2(rank + 1)."""
    return F.lit(1.0) / F.log2(rank + F.lit(1))


def ideal_dcg(relevant: Column, k: int = 100) -> Column:
    """Best possible DCG for a user with ``relevant`` true items and lists of length ``k``."""
    n = F.least(relevant, F.lit(k)).cast("int")
    return F.when(n <= 0, F.lit(0.0)).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), n),
            F.lit(0.0),
            lambda acc, r: acc + F.lit(1.0) / F.log2(r + F.lit(1)),
        )
    )
