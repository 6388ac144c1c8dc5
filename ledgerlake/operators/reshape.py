"""Wide-to-long reshaping of repeating column groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import col


def unpivot_pairs(df: DataFrame, keys: list[str], pairs: list[tuple[str, str]], index_name: str,
                  names: tuple[str, str], value_type: str = "double") -> DataFrame:
    """Turn numbered column pairs into one row per pair and input row, keeping all-null pairs.

    ``pairs[i]`` becomes the row with ``index_name = i + 1``. Values are widened to ``value_type`` so pairs
    of different numeric types line up. Missing columns read as null. A generator, no shuffle.
    """
    present = set(df.columns)

    def value(c: str):
        return col(c).cast(value_type) if c in present else F.lit(None).cast(value_type)

    items = F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias(index_name), value(a).alias(names[0]), value(b).alias(names[1]))
        for i, (a, b) in enumerate(pairs)
    ])
    return df.select(*[col(k) for k in keys], F.inline(items))


def unpivot_columns(df: DataFrame, keys: list[str], columns: list[str], name_col: str, value_col: str,
                    label=lambda c: c) -> DataFrame:
    """One row per input row and listed column: the keys, the column's label and its value."""
    items = F.array(*[
        F.struct(F.lit(label(c)).alias(name_col), col(c).alias(value_col)) for c in columns if c in df.columns
    ])
    return df.select(*[col(k) for k in keys], F.inline(items))
