"""Text column expressions: slugs, display labels, French number text and search."""

from __future__ import annotations

import functools
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terroir.functions.numeric import round_half_away

# Python functions of this module run inside tasks; ship them by value so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NARROW_NBSP = "\u202f"


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """(matching, replacement) for ``translate``: accented letters to their base letter.

    Built by rule from the Unicode database: every BMP character whose canonical
    decomposition is a base character followed only by combining marks maps to that
    base; the combining marks themselves come last in ``matching`` with no
    replacement, so ``translate`` deletes them. Letters without a decomposition
    (such as ``œ``) are left alone.
    """
    src, dst, marks = [], [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        d = unicodedata.normalize("NFD", ch)
        if len(d) > 1 and all(unicodedata.combining(c) for c in d[1:]):
            src.append(ch)
            dst.append(d[0])
    return "".join(src) + "".join(marks), "".join(dst)


def strip_accents(col: Column) -> Column:
    """Removes accents: ``é`` → ``e``, combining marks deleted, ``œ`` unchanged."""
    matching, replace = _accent_table()
    return F.translate(col, matching, replace)


def _dash_runs(lowered: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(lowered, "[^a-z0-9]+", "-"), "^-+|-+$", "")


def stats_slug(name: Column) -> Column:
    """Slug used in the statistics tables.

    Accents stripped, lower-cased, every run of characters outside ``a-z0-9`` made
    ``-`` and outer dashes trimmed: ``L’Écluse`` → ``l-ecluse``, ``Cœur`` → ``c-ur``.
    """
    return _dash_runs(F.lower(strip_accents(name)))


def _nfkd_ascii(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii"),
        na_action="ignore",
    )


nfkd_ascii = F.pandas_udf(_nfkd_ascii, T.StringType())
nfkd_ascii.__doc__ = "NFKD decomposition with every non-ASCII character dropped (Arrow-batched)."


def file_slug(name: Column) -> Column:
    """Slug used for export file names.

    NFKD-decomposed, non-ASCII characters dropped, lower-cased, runs outside
    ``a-z0-9`` made ``-``, outer dashes trimmed, and ``commune`` when nothing is
    left: ``L’Écluse`` → ``lecluse``, ``Cœur`` → ``cur``, ``!!!`` → ``commune``.
    Apply it to distinct names, not to fact rows: it runs in Python.
    """
    slug = _dash_runs(F.lower(nfkd_ascii(name)))
    return F.when(name.isNull(), F.lit(None)).when(slug == "", F.lit("commune")).otherwise(slug)


# Display overrides of the dashboard for long official chapter names, as written there.
DASHBOARD_LABELS = {
    "Céréales et pseudo-céréales": "Céréales",
    "Cultures industrielles et plantes sarclées": "Cultures industrielles",
    "Prairies ou pâturages permanents": "Prairies permanentes",
    "Oléagineux": "Oléagineux",
    "Surfaces herbacées temporaires et mélanges avec graminées": "Surfaces herbacées temp.",
    "Légumes et fruits (sauf légumineuses) – Alimentation humaine ou animale": "Légumes et fruits",
    "Autres surfaces admissibles spécifiques": "Autres surfaces spécifiques",
    "Arboriculture fruitière et viticulture, plantes à parfum, aromatiques et médicinales (PPAM) arbustives et arborées": "Arboriculture / viticulture",
    "Plantes à parfum, aromatiques et médicinales et plantes ornementales (hors espèces arbustives et arborées)": "PPAM / ornementales",
    "Divers – Surfaces non admissibles aux aides 1er pilier": "Divers (non admissible)",
    "Autres": "Autres",
}


def truncate_label(col: Column, max_len: int, keep: int) -> Column:
    """Names longer than ``max_len`` code points become their first ``keep`` plus ``…``."""
    return F.when(F.char_length(col) > max_len, F.concat(F.substring(col, 1, keep), F.lit("…"))).otherwise(col)


def dashboard_label(col: Column, overrides: dict[str, str] | None = None) -> Column:
    """Dashboard chapter label: override, else over 32 characters cut to 30 plus ``…``."""
    table = DASHBOARD_LABELS if overrides is None else overrides
    mapping = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col), truncate_label(col, 32, 30))


def deck_label(col: Column) -> Column:
    """Slide label: NULL becomes empty text, over 42 characters cut to 41 plus ``…``."""
    return truncate_label(F.coalesce(col, F.lit("")), 42, 41)


def french_integer(col: Column) -> Column:
    """Integer text with digit groups of three separated by U+202F: ``12 345``."""
    return F.regexp_replace(F.format_number(col, 0), ",", NARROW_NBSP)


def french_decimal(col: Column, decimals: int = 1) -> Column:
    """Decimal text with U+202F groups and a decimal comma: ``1 234,5``.

    The value is first rounded half away from zero in doubles.
    """
    text = F.format_number(round_half_away(col, decimals), decimals)
    return F.regexp_replace(F.regexp_replace(text, ",", NARROW_NBSP), r"\.", ",")


def percent_text(fraction: Column) -> Column:
    """``fraction * 100`` rounded to one decimal (halves away from zero), then ``%``: ``12.3%``."""
    rounded = round_half_away(fraction * F.lit(100.0), 1)
    return F.concat(F.regexp_replace(F.format_number(rounded, 1), ",", ""), F.lit("%"))


def search_matches(fields: list[Column], text: str) -> Column:
    """Case-insensitive, accent-sensitive substring search over space-joined fields.

    NULL fields count as empty text and keep their separator; the search text is
    trimmed and lower-cased, and a blank search keeps every row.
    """
    q = (text or "").strip().lower()
    if not q:
        return F.lit(True)
    joined = F.concat_ws(" ", *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])
    return F.lower(joined).contains(F.lit(q))
