"""Parameters of the recommendation flow, with the defaults the job uses."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MiningConfig:
    """Candidate mining: who may form pairs and which pairs are kept."""

    min_degree: int = 8          # shortest clean list that mines pairs (inclusive)
    max_degree: int = 1000       # longest clean list that mines pairs (inclusive)
    min_group: int = 2           # smallest hub group kept (inclusive)
    max_group: int = 2000        # largest hub group kept (inclusive); bigger ones are dropped whole
    match_mask: bool = True      # group by (friend, mask) rather than by friend alone
    slots: int = 20              # number of relationship slots
    more_than: int = 8           # a candidate shares strictly more common friends than this
    shards: int = 107            # candidate table is split by person1 mod shards
    shards_per_pass: int = 107   # shards aggregated per shuffle pass; lower it to bound shuffle disk
    pair_rows_per_partition: int = 2_000_000  # target pair rows per task when expanding groups
    max_expansion_partitions: int = 100_000   # upper bound on expansion tasks; rows per task grow beyond it


@dataclass(frozen=True)
class TargetConfig:
    """Which users receive recommendations and how many."""

    modulus: int = 11
    remainder: int = 7
    k: int = 100


@dataclass(frozen=True)
class ModelConfig:
    """Training data selection and model settings."""

    train_shards: tuple[int, ...] = (6,)   # empty means every shard
    train_fraction: float = 0.1
    seed: int = 11
    scorer: str = "random_forest"          # random_forest, boosted_trees, logistic, blend or vote_blend
    forest_trees: int = 50
    forest_depth: int = 7
    max_bins: int = 32
    boost_rounds: int = 50
    boost_depth: int = 5
    boost_step: float = 0.1
    logistic_iterations: int = 100
    logistic_penalty: float = 0.0          # weight of the squared coefficients
    fit_rows_per_partition: int = 1_000_000   # fixed training layout: rows per partition
    beta: float = 2.0


@dataclass(frozen=True)
class FlowConfig:
    mining: MiningConfig = field(default_factory=MiningConfig)
    targets: TargetConfig = field(default_factory=TargetConfig)
    model: ModelConfig = field(default_factory=ModelConfig)
