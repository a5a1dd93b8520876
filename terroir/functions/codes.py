"""Category code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Top-level land cover group: the leading "CS" and its digits, at the very start.
COVER_GROUP_PATTERN = r"^(CS[0-9]+)"


def code_group(code: Column, pattern: str = COVER_GROUP_PATTERN) -> Column:
    """Parent group from a code prefix: ``CS2.2.1`` → ``CS2``, ``CS12.3`` → ``CS12``.

    No match gives ``''`` (``XX``, `` CS2.1``, lower case) and NULL stays NULL.
    """
    return F.regexp_extract(code, pattern, 1)
