"""Reusable DataFrame operators."""

from quarry.operators.components import connected_components
from quarry.operators.lookup import (
    blank_prefix_join,
    broadcast_if_small,
    exact_lookup,
    last_wins,
    lookup_size,
    shortest_prefix_lookup,
)
from quarry.operators.nearest import nearest_points
from quarry.operators.quality import count_with_observed, split_by_reason
from quarry.operators.ranking import top_k, with_position
from quarry.operators.sessions import session_starts, sessionize
from quarry.operators.sets import intersect_distinct, sample_with_replacement, union_all
from quarry.operators.upsert import merge_by_key

__all__ = [
    "connected_components",
    "nearest_points",
    "blank_prefix_join",
    "broadcast_if_small",
    "exact_lookup",
    "last_wins",
    "lookup_size",
    "shortest_prefix_lookup",
    "count_with_observed",
    "split_by_reason",
    "top_k",
    "with_position",
    "session_starts",
    "sessionize",
    "intersect_distinct",
    "sample_with_replacement",
    "union_all",
    "merge_by_key",
]
