"""Labelling fact rows from the crop dictionary.

Two lookups exist, as in the dashboards they serve:

* :func:`label_codes` is the statistics join: a plain left join, so a code that
  appears on two dictionary rows matches both and its rows count twice, with
  fallbacks for codes missing from the dictionary.
* :func:`enrich_features` labels exported features on read: one dictionary entry
  per code (the later one wins), so it never multiplies rows.

The dictionary is a hand-kept workbook of about 150 rows. It is broadcast only
after its planned size is checked (:func:`broadcast_if_small`); a larger table
falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNCLASSIFIED = "Non classé"
MISSING_CHAPTER = UNCLASSIFIED
# Broadcast bound for dimension tables, in bytes of the planned relation.
BROADCAST_LIMIT = 64 * 1024 * 1024


def planned_size(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame, in bytes, without running it."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast only when its planned size is within ``limit`` bytes."""
    return F.broadcast(df) if planned_size(df) <= limit else df


def label_codes(
    facts: DataFrame,
    dictionary: DataFrame,
    code: str = "code_cultu",
    missing_chapter: str = UNCLASSIFIED,
) -> DataFrame:
    """Adds ``nom_culture``, ``num_chapitre``, ``nom_chapitre``, ``categorie_surf_agricole``.

    Left join on ``facts[code] = code_culture`` exactly. Unmatched codes (and NULL
    codes) get ``nom_culture`` = the code itself, chapter number ``'0'``, chapter
    ``missing_chapter`` and category ``'NC'``; NULL dictionary cells get the same
    fallbacks. Duplicate dictionary codes multiply the matching rows.
    """
    d = dictionary.select(
        F.col("code_culture").alias("_d_code"),
        F.col("nom_culture").alias("_d_nom_culture"),
        F.col("num_chapitre").alias("_d_num_chapitre"),
        F.col("nom_chapitre").alias("_d_nom_chapitre"),
        F.col("categorie_surf_agricole").alias("_d_categorie"),
    )
    joined = facts.join(broadcast_if_small(d), facts[code] == d["_d_code"], "left")
    return joined.select(
        *[facts[c] for c in facts.columns],
        F.coalesce(F.col("_d_nom_culture"), facts[code]).alias("nom_culture"),
        F.coalesce(F.col("_d_num_chapitre"), F.lit("0")).alias("num_chapitre"),
        F.coalesce(F.col("_d_nom_chapitre"), F.lit(missing_chapter)).alias("nom_chapitre"),
        F.coalesce(F.col("_d_categorie"), F.lit("NC")).alias("categorie_surf_agricole"),
    )


def dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """One entry per code: of rows sharing a code, the one later in dictionary order wins.

    Dictionary order is ``num_chapitre`` (NULL last), then ``code_culture``, then the
    row's position in the workbook. Columns: ``code_culture``, ``nom_culture``,
    ``num_chapitre``, ``nom_chapitre``, ``categorie_surf_agricole``.
    """
    with_pos = dictionary.withColumn("_pos", F.monotonically_increasing_id())
    order = F.struct(
        F.col("num_chapitre").isNull(),
        F.coalesce(F.col("num_chapitre"), F.lit("")),
        F.col("_pos"),
    )
    entry = F.struct("nom_culture", "num_chapitre", "nom_chapitre", "categorie_surf_agricole")
    last = with_pos.groupBy("code_culture").agg(F.max_by(entry, order).alias("_e"))
    return last.select("code_culture", "_e.*")


def enrich_features(
    features: DataFrame,
    dictionary: DataFrame,
    code: str = "k",
    missing_chapter: str | None = UNCLASSIFIED,
) -> DataFrame:
    """Adds ``nom_culture`` and ``nom_chapitre`` from one dictionary entry per code.

    Never changes the row count. ``nom_culture`` is the entry's name, else the code
    (NULL stays NULL); ``nom_chapitre`` is the entry's chapter, else
    ``missing_chapter`` (pass None to keep NULL and tell "no entry" apart).
    Also adds ``_has_entry``.
    """
    e = dictionary_entries(dictionary).select(
        F.col("code_culture").alias("_e_code"),
        F.col("nom_culture").alias("_e_nom_culture"),
        F.col("nom_chapitre").alias("_e_nom_chapitre"),
    )
    joined = features.join(broadcast_if_small(e), features[code] == e["_e_code"], "left")
    chapter = F.col("_e_nom_chapitre")
    if missing_chapter is not None:
        chapter = F.coalesce(chapter, F.lit(missing_chapter))
    return joined.select(
        *[features[c] for c in features.columns],
        F.coalesce(F.col("_e_nom_culture"), features[code]).alias("nom_culture"),
        chapter.alias("nom_chapitre"),
        F.col("_e_code").isNotNull().alias("_has_entry"),
    )
