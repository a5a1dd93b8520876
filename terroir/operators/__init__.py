"""Table operators: labelling joins, aggregations, ranking and selections.

Every operator is a ``DataFrame -> DataFrame`` function with column names as
arguments, written with Spark's built-in expressions so Catalyst can prune,
push down and fuse them.
"""

from terroir.operators.aggregates import (
    count_by,
    count_present,
    roll_up,
    surface_totals,
    zone_centre_lonlat,
    zone_extent,
)
from terroir.operators.labels import (
    MISSING_CHAPTER,
    broadcast_if_small,
    dictionary_entries,
    enrich_features,
    label_codes,
)
from terroir.operators.partitioning import spread_for_cpu
from terroir.operators.selection import flag_selection, select_members
from terroir.operators.ranking import (
    dominant_by_zone,
    major_categories,
    rank_within,
    share_of_total,
    top_k_in_group,
    top_n_other,
)

__all__ = [
    "MISSING_CHAPTER",
    "broadcast_if_small",
    "count_by",
    "count_present",
    "dictionary_entries",
    "dominant_by_zone",
    "enrich_features",
    "flag_selection",
    "label_codes",
    "major_categories",
    "rank_within",
    "roll_up",
    "select_members",
    "share_of_total",
    "spread_for_cpu",
    "surface_totals",
    "top_k_in_group",
    "top_n_other",
    "zone_centre_lonlat",
    "zone_extent",
]
