"""Column expressions shared by the operators."""

from tasteflow.functions.expressions import (
    epoch_seconds_to_date,
    is_whole_star,
    pair_hash_bucket,
    split_pipe_list,
    strict_double,
)

__all__ = [
    "epoch_seconds_to_date",
    "is_whole_star",
    "pair_hash_bucket",
    "split_pipe_list",
    "strict_double",
]
