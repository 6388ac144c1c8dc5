"""Yes/no flag parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip

# Flag spellings, compared after stripping outer white space and lower-casing.
TRUE_TOKENS = ("yes", "y", "true", "1", "1.0")
FALSE_TOKENS = ("no", "n", "false", "0", "0.0")
MISSING_FLAG_TOKENS = ("n/r", "-", "", "none", "nan")


def flag_token(c: str | Column) -> Column:
    """The comparison form of a flag cell: stripped and lower-cased."""
    return F.lower(strip(c))


def coerce_flag(c: str | Column) -> Column:
    """1 for a yes spelling, 0 for a no spelling, null for missing or unknown text; type bigint."""
    t = flag_token(c)
    return F.when(t.isin(*TRUE_TOKENS), F.lit(1)).when(t.isin(*FALSE_TOKENS), F.lit(0)).cast("bigint")


def is_unknown_flag(c: str | Column) -> Column:
    """True for a non-null token that is neither a yes, a no nor a missing spelling.

    The text ``null`` is missing only as the CSV reader knows it, exactly spelled; read first, it never gets here.
    """
    t = flag_token(c)
    return t.isNotNull() & ~t.isin(*TRUE_TOKENS, *FALSE_TOKENS, *MISSING_FLAG_TOKENS)
