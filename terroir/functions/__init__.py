"""Column expressions built from Spark's own functions, so they stay in generated code."""

from terroir.functions.codes import code_group
from terroir.functions.numeric import guarded_share, hectares_3, round_half_away, share
from terroir.functions.projection import lambert93_to_lonlat
from terroir.functions.text import (
    dashboard_label,
    deck_label,
    file_slug,
    french_decimal,
    french_integer,
    percent_text,
    search_matches,
    stats_slug,
    strip_accents,
)

__all__ = [
    "code_group",
    "dashboard_label",
    "deck_label",
    "file_slug",
    "french_decimal",
    "french_integer",
    "guarded_share",
    "hectares_3",
    "lambert93_to_lonlat",
    "percent_text",
    "round_half_away",
    "search_matches",
    "share",
    "stats_slug",
    "strip_accents",
]
