"""Reusable DataFrame operators the warehouse jobs are composed from."""

from playmart.operators.relational import (
    PLAY_PAGE,
    count_by,
    distinct_rows,
    keep_newest,
    lookup_dimension,
    newest_per_key,
    order_by_count,
    plays,
    top_k_per_group,
)
from playmart.operators.ids import with_row_ids

__all__ = [
    "PLAY_PAGE", "count_by", "distinct_rows", "keep_newest", "lookup_dimension", "newest_per_key",
    "order_by_count", "plays", "top_k_per_group", "with_row_ids",
]
