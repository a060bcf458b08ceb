"""Text column expressions shared by every job.

Analyst sheets and registers carry padded names, odd case and non-breaking
spaces.  Names are cleaned once (``clean_text``) for display and compared
through ``text_key`` (cleaned and lower-cased).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Non-breaking spaces become spaces, then leading and trailing spaces go."""
    return F.trim(F.translate(_col(c), NBSP, " "))


def text_key(c: Column | str) -> Column:
    """Comparison form of a name: cleaned and lower-cased."""
    return F.lower(clean_text(c))


def blank_to_null(c: Column | str) -> Column:
    """Cleaned text, with empty strings turned into null."""
    cleaned = clean_text(c)
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def compose_id(*parts: Column | str, sep: str = "_") -> Column:
    """Join parts with ``sep``; any null part gives null (unlike concat_ws)."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


def split_group_name(c: Column | str) -> tuple[Column, Column]:
    """Technology and zone of a resource group name ``<tech>_<zone>``.

    The split is at the second underscore, or at the first when there is only
    one; a name without underscore is all technology and has no zone.
    ``Wind_Onshore_North`` -> (``Wind_Onshore``, ``North``),
    ``Coal_North`` -> (``Coal``, ``North``).
    """
    name = _col(c)
    two = F.regexp_extract(name, r"^([^_]*_[^_]*)_(.*)$", 1)
    two_zone = F.regexp_extract(name, r"^([^_]*_[^_]*)_(.*)$", 2)
    one = F.regexp_extract(name, r"^([^_]*)_(.*)$", 1)
    one_zone = F.regexp_extract(name, r"^([^_]*)_(.*)$", 2)
    has_two = name.rlike(r"^[^_]*_[^_]*_")
    has_one = name.contains("_")
    tech = F.when(has_two, two).when(has_one, one).otherwise(name)
    zone = (
        F.when(has_two, two_zone)
        .when(has_one, one_zone)
        .otherwise(F.lit(None).cast("string"))
    )
    return tech, zone


def base_fuel(c: Column | str) -> Column:
    """Text after the first underscore; ``Sun_Dist`` and plain names unchanged."""
    name = _col(c)
    return (
        F.when(name == "Sun_Dist", name)
        .when(name.contains("_"), F.regexp_extract(name, r"^[^_]*_(.*)$", 1))
        .otherwise(name)
    )


def replace_text(c: Column | str, pairs, first_only: bool = False) -> Column:
    """Literal replacements applied in order; with ``first_only`` only the first
    occurrence of each (anchored at a match of the literal text)."""
    import re

    out = _col(c)
    for old, new in pairs:
        if first_only:
            out = F.regexp_replace(out, "^(.*?)" + re.escape(old), "$1" + new.replace("$", "\\$"))
        else:
            out = F.replace(out, F.lit(old), F.lit(new))
    return out


def format_cell(c: Column | str, kind: str) -> Column:
    """Report text of a value: numbers with thousands separators (two places,
    integers none), dates as ISO, timestamps to the second; nulls blank."""
    v = _col(c)
    text = {
        "int": F.format_number(v, 0),
        "double": F.format_number(v, 2),
        "date": F.date_format(v, "yyyy-MM-dd"),
        "timestamp": F.date_format(v, "yyyy-MM-dd HH:mm:ss"),
    }.get(kind, v.cast("string"))
    return F.coalesce(text, F.lit(""))


def round_values(c: Column | str, kind: str = "double") -> Column:
    """Doubles rounded half-even to 8 places; timestamps to the nearest second."""
    v = _col(c)
    if kind == "timestamp":
        return F.date_trunc("second", F.timestamp_add("MILLISECOND", F.lit(500), v))
    return F.bround(v, 8)


def first_non_null(actual: Column | str, assumed: Column | str) -> Column:
    """The actual value where present, else the assumed one."""
    return F.coalesce(_col(actual), _col(assumed))
