"""Text helpers shared by the reference SQL statements of the jobs (DuckDB dialect)."""

from __future__ import annotations


def key(col: str) -> str:
    """Comparison form of a name: U+00A0 to space, trimmed, lower case."""
    return f"lower(trim(replace({col}, chr(160), ' ')))"


def clean(col: str) -> str:
    """Display form of a name: U+00A0 to space, trimmed."""
    return f"trim(replace({col}, chr(160), ' '))"


def blank_null(col: str) -> str:
    """Cleaned text, empty strings as null."""
    return f"nullif({clean(col)}, '')"


LEAP = "((({y}) % 4 = 0 AND ({y}) % 100 <> 0) OR ({y}) % 400 = 0)"


def hours_in_year(y: str) -> str:
    return f"(CASE WHEN {LEAP.format(y=y)} THEN 8784 ELSE 8760 END)"
