"""Writers: JSON arrays of result tables and GeoJSON FeatureCollections."""

from terroir.sinks.files import staging_folder
from terroir.sinks.geojson import (
    current_run_dir,
    feature_text,
    join_fragments,
    new_run,
    write_fragments,
)
from terroir.sinks.json_array import write_json_array, write_json_object

__all__ = [
    "current_run_dir",
    "feature_text",
    "join_fragments",
    "new_run",
    "staging_folder",
    "write_fragments",
    "write_json_array",
    "write_json_object",
]
