"""Selections by set membership and the highlight flag of the crop map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_members(df: DataFrame, members: DataFrame, column: str, member_column: str, negate: bool = False) -> DataFrame:
    """Rows whose ``column`` is in ``members[member_column]`` (or not in it, with ``negate``).

    A semi (or anti) join with NULL-safe equality, so a NULL value is a member only
    of a set holding NULL. ``members`` should be a bounded set (chapters, major crops).
    """
    cond = df[column].eqNullSafe(members[member_column])
    return df.join(members, cond, "left_anti" if negate else "left_semi")


def flag_selection(df: DataFrame, column: str, selected: str, majors: DataFrame | None, other: str, name: str = "_selected") -> DataFrame:
    """Adds a boolean ``name``: the row is in the selected class.

    Selecting ``other`` flags rows whose ``column`` is not among ``majors`` (a
    one-column DataFrame of bounded size, broadcast), NULL included; any other
    selection flags rows equal to it.
    """
    if selected == other:
        if majors is None:
            raise ValueError("selecting the other class needs the major classes")
        m = F.broadcast(majors.select(F.col(majors.columns[0]).alias("_member")).distinct())
        tagged = df.join(m, df[column] == m["_member"], "left")
        return tagged.withColumn(name, F.col("_member").isNull()).drop("_member")
    flag: Column = F.coalesce(df[column] == F.lit(selected), F.lit(False))
    return df.withColumn(name, flag)
