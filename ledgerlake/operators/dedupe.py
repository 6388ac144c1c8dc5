"""Keeping one row per key, distinct values and bounded previews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import col


def line_hashes(df: DataFrame, columns: list[str] | None = None, read: Callable[[Column], Column] | None = None) -> list[Column]:
    """Two independent hashes of 64 bits that stand for a whole line, so that copies are found without moving wide lines.

    Columns of one type are hashed as an array, which keeps the code of wide tables short. ``read`` is applied to each value
    first. Hashes pass over nulls, so the places of nulls count too.
    """
    by_type: dict[str, list[str]] = {}
    for c, t in df.dtypes:
        if columns is None or c in columns:
            by_type.setdefault(t, []).append(c)
    values = [F.array(*map(col, names)) for names in by_type.values()]
    if read is not None:
        values = [F.transform(v, read) for v in values]
    nulls = [F.transform(v, lambda x: x.isNull()) for v in values]
    return [F.xxhash64(F.lit(seed), *nulls, *values).alias(f"hash {seed}") for seed in (1, 2)]


def dedupe_by_key(df: DataFrame, keys: list[str], tiebreak: list[str] | None = None) -> DataFrame:
    """One whole row per key (null keys form one group).

    The survivor is the row whose ``tiebreak`` columns (default: every non-key column, in order) are
    smallest, so reruns pick the same row. It is computed as a ``min`` over a struct of the row: an
    aggregate that combines partially on the map side, so a key holding a third of the table is reduced
    inside each task instead of being gathered into one.
    """
    others = [c for c in df.columns if c not in keys]
    order = tiebreak if tiebreak is not None else others
    rest = [c for c in others if c not in order]
    row = F.struct(*[col(c) for c in order], *[col(c) for c in rest])
    picked = df.groupBy(*[col(k) for k in keys]).agg(F.min(row).alias("_row"))
    return picked.select(*[col(c) if c in keys else F.col(f"_row.`{c}`").alias(c) for c in df.columns])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column as spelled, null included."""
    return df.select(col(column)).distinct()


def sort_all(df: DataFrame, first: list[str]) -> list[Column]:
    """Ascending, nulls-first sort keys: ``first``, then every remaining column in table order."""
    rest = [c for c in df.columns if c not in first]
    return [col(c).asc_nulls_first() for c in [*first, *rest]]


def head_rows(df: DataFrame, n: int = 20, first: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n: each task keeps at most ``n`` rows)."""
    return df.orderBy(*sort_all(df, first or [])).limit(n)
