"""DataFrame operators built from Spark primitives."""

from reviewmart.operators.aggregate import (
    attach_group_totals,
    cube_totals,
    grouping_level,
    rollup_totals,
    weighted_sum,
)
from reviewmart.operators.dedup import keep_most_complete
from reviewmart.operators.ranking import ordered, sort_spec, top_k, top_k_per_group
from reviewmart.operators.reshape import struct_to_columns, unpivot_struct
from reviewmart.operators.skew import salted_entity_join

__all__ = [
    "attach_group_totals",
    "cube_totals",
    "grouping_level",
    "keep_most_complete",
    "ordered",
    "rollup_totals",
    "salted_entity_join",
    "sort_spec",
    "struct_to_columns",
    "top_k",
    "top_k_per_group",
    "unpivot_struct",
    "weighted_sum",
]
