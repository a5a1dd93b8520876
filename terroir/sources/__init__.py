"""Readers: Parquet tables, statistics JSON arrays, GeoJSON exports and workbooks."""
from terroir.sources.tables import (
    COVER_COLUMNS,
    DICTIONARY_COLUMNS,
    PARCEL_COLUMNS,
    describe_columns,
    read_cover,
    read_crop_codes,
    read_parcels,
    read_table,
)
from terroir.sources.workbook import read_workbook

__all__ = [
    "COVER_COLUMNS",
    "DICTIONARY_COLUMNS",
    "PARCEL_COLUMNS",
    "describe_columns",
    "read_cover",
    "read_crop_codes",
    "read_parcels",
    "read_table",
    "read_workbook",
]
