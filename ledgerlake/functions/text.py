"""Text cleaning: outer white space, missing-value spellings and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 spellings a default CSV read treats as missing, matched exactly (case-sensitive, no stripping).
CSV_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Missing-value spellings of hand-kept workbooks, matched case-sensitively after stripping outer white space.
MISSING_SENTINELS = ("N/R", "n/r", "-", "", "None", "nan")

# The characters Python's str.strip() removes: ASCII white space and separators, and the Unicode spaces
# (no-break, en/em, thin, ideographic ...), line and paragraph separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def col(c: str | Column) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove white space of any kind from both ends; inner white space is kept."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def csv_missing_to_null(c: str | Column) -> Column:
    """Null a value that equals one of the CSV reader's missing tokens; keep every other value byte for byte."""
    c = col(c)
    return F.when(~c.isin(*CSV_MISSING_TOKENS), c)


def null_sentinels(c: str | Column) -> Column:
    """Strip outer white space, then null the workbook missing-value spellings (case-sensitive)."""
    s = strip(c)
    return F.when(~s.isin(*MISSING_SENTINELS), s)


def normalize_header_name(name: str) -> str:
    """Column name for a display header: strip, lower-case, space to _, % to pct, / to _ (in that order).

    Runs of spaces are not collapsed and other punctuation survives, so names may need back-quoting.
    """
    return name.strip().lower().replace(" ", "_").replace("%", "pct").replace("/", "_")


def normalize_header(c: str | Column) -> Column:
    """Column version of :func:`normalize_header_name`, for headers held in a DataFrame."""
    s = F.lower(strip(c))
    return F.replace(F.replace(F.replace(s, F.lit(" "), F.lit("_")), F.lit("%"), F.lit("pct")), F.lit("/"), F.lit("_"))
