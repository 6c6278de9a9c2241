"""Column expressions shared by the operators."""

from amity.functions.columns import (
    discount,
    ideal_dcg,
    is_target,
    mask_slot,
    require_not_null,
    shard_of,
)
