"""Text normalisation for coded and free-text crash fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for free-text fields: regular white space plus the no-break space.
WHITESPACE_RUN = r"[\s\x{00A0}]+"
# A term of a narrative: a maximal run of the letters a-z after lower-casing.
TERM_PATTERN = r"[a-z]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze(c: str | Column) -> Column:
    """Trim, upper-case and collapse inner runs of white space to one space."""
    return F.upper(F.trim(F.regexp_replace(col(c), WHITESPACE_RUN, " ")))


def squeeze_or_null(c: str | Column) -> Column:
    """``squeeze`` with an empty result turned into NULL."""
    s = squeeze(c)
    return F.when(s != "", s)


def code(c: str | Column) -> Column:
    """Trim spaces and upper-case; NULL or empty gives NULL."""
    s = F.upper(F.trim(col(c)))
    return F.when(s != "", s)


def county(c: str | Column = "CNTY_NAME") -> Column:
    """County name trimmed and upper-cased; NULL when NULL or empty."""
    return code(c).alias("county")


def narrative_terms(c: str | Column) -> Column:
    """Array of the lower-case a-z terms of a text (empty array for NULL text)."""
    return F.coalesce(F.regexp_extract_all(F.lower(col(c)), F.lit(f"({TERM_PATTERN})"), 1),
                      F.array().cast("array<string>"))
