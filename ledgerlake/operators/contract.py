"""Declarative type contracts and their application to bronze text tables.

A contract lists column names under four kinds: ``float``, ``int``, ``boolean`` and ``date``. Applying it
keeps every row, every column and the column order; nothing is rejected:

* float columns become doubles (:func:`~ledgerlake.functions.numbers.parse_number`);
* int columns become bigint when every parsed value of the column is whole and in range, else they stay
  double and a warning names the column;
* boolean columns become 0/1 bigints; a column listed both as int and boolean gets the int pass first and
  the flag pass on the text of its result;
* date columns become zone-less timestamps;
* unlisted text columns take the type a default CSV reader would infer from their values.

Two kinds of decision depend on the data (int width and inferred types), so applying a contract runs one
aggregate over the input before it builds a single projection. The aggregate has partial (map-side)
aggregation and returns one row, whatever the size of the table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import coerce_timestamp, read_timestamp, truncate_to_millis
from ledgerlake.functions.flags import coerce_flag, flag_token, is_unknown_flag
from ledgerlake.functions.numbers import (
    NUMBER_PATTERN, INTEGER_PATTERN, fits_bigint, is_finite, is_whole, parse_integer, parse_number,
    read_integer, read_number,
)
from ledgerlake.functions.text import col, csv_missing_to_null, strip

log = logging.getLogger(__name__)

KINDS = ("float", "int", "boolean", "date")
"""Order in which kinds are applied to a column listed under several of them."""

BOOLEAN_TEXT = ("True", "False", "true", "false", "TRUE", "FALSE")


@dataclass(frozen=True)
class Contract:
    dataset: str
    columns: dict[str, tuple[str, ...]] = field(default_factory=dict)
    """Kind -> column names, in contract order."""

    def of_kind(self, kind: str) -> tuple[str, ...]:
        return self.columns.get(kind, ())

    def kinds_of(self, column: str) -> tuple[str, ...]:
        return tuple(k for k in KINDS if column in self.columns.get(k, ()))

    @property
    def listed(self) -> set[str]:
        return {c for cols in self.columns.values() for c in cols}

    @staticmethod
    def from_table(column_kinds: DataFrame, dataset: str) -> "Contract":
        """Read one dataset's contract from a ``(dataset, column_name, kind, position)`` table.

        Contracts are configuration (a few hundred rows at most), so they are brought to the driver.
        Repeated rows are copies and count once.
        """
        rows = column_kinds.where(F.col("dataset") == dataset).select("column_name", "kind", "position").collect()
        cols: dict[str, list[str]] = {}
        for column, kind, _ in sorted(set(map(tuple, rows)), key=lambda r: (r[2], r[1], r[0])):
            names = cols.setdefault(kind, [])
            if column not in names:
                names.append(column)
        return Contract(dataset, {k: tuple(v) for k, v in cols.items()})


def csv_scan(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Null the CSV reader's 19 missing tokens in every string column; other columns pass unchanged."""
    exprs = [
        csv_missing_to_null(c).alias(c) if t == "string" and c not in keep else col(c)
        for c, t in df.dtypes
    ]
    return df.select(*exprs)


def text_type(c: str) -> Column:
    """Type that a single text reads as under CSV inference: bigint, double, boolean or string; null if it is missing."""
    v = col(c)
    return (
        F.when(v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull(), "bigint")
        .when(v.rlike(NUMBER_PATTERN), "double")
        .when(v.isin(*BOOLEAN_TEXT), "boolean")
        .when(v.isNotNull(), "string")
    )


def inferred_type_tests(c: str) -> tuple[Column, Column, Column]:
    """Aggregates telling whether a text column reads as bigint, double or boolean, from the :func:`text_type` of its cells."""
    t = col(c)
    return F.bool_and(t.eqNullSafe("bigint")), F.bool_and(t.isNull() | t.isin("bigint", "double")), F.bool_and(t.isNull() | (t == "boolean"))


def count_misfits(value: str, type_name: str) -> Column:
    """Number of texts that are numbers but not whole 64-bit integers; those known to be integers aren't parsed again."""
    return F.count_if((col(type_name) != "bigint") & ~fits_bigint(value))


def inferred_type(all_int: Column, all_num: Column, all_bool: Column) -> Column:
    """Name of the inferred type from the three tests; a column without rows is text."""
    return (
        F.when(all_int, F.lit("bigint"))
        .when(all_num, F.lit("double"))
        .when(all_bool, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def cast_inferred(c: str, type_name: str) -> Column:
    v = col(c)
    if type_name == "bigint":
        return v.try_cast("bigint")
    if type_name == "double":
        return v.try_cast("double")
    if type_name == "boolean":
        return F.when(v.isNotNull(), F.lower(v) == F.lit("true"))
    return v


@dataclass(frozen=True)
class Resolution:
    """The data-dependent decisions of one contract application."""

    int_types: dict[str, str]
    """int-kind column -> ``bigint`` or ``double``."""
    inferred: dict[str, str]
    """unlisted text column -> inferred type name."""
    unknown_flags: tuple[tuple[str, str, int], ...] = ()
    """(column, token, occurrences) for the first unknown flag tokens of each boolean-kind column."""

    @property
    def kept_double(self) -> list[str]:
        return [c for c, t in self.int_types.items() if t == "double"]


def _stage_text(c: str, kinds: tuple[str, ...], upto: str, int_type: str = "double") -> Column:
    """Text a column has when the pass of kind ``upto`` starts: the raw text, or that of the previous pass."""
    value: Column = col(c)
    for k in kinds:
        if k == upto:
            return value
        value = _coerce(value, k, int_type).cast("string")
    return value


def flag_stage(df: DataFrame, contract: Contract, resolution: Resolution) -> DataFrame:
    """The boolean-kind columns as the text their flag pass reads (after any earlier pass of that column)."""
    cols = [c for c in contract.of_kind("boolean") if c in df.columns]
    return df.select(*[
        _stage_text(c, contract.kinds_of(c), "boolean", resolution.int_types.get(c, "double")).alias(c)
        for c in cols
    ])


def _coerce(text: Column, kind: str, int_type: str) -> Column:
    if kind == "float":
        return parse_number(text)
    if kind == "int":
        return parse_integer(text) if int_type == "bigint" else parse_number(text)
    if kind == "boolean":
        return coerce_flag(text)
    return coerce_timestamp(text)


def long_cells(df: DataFrame, entries: list[tuple[str, Column]], label: str = "column_name",
               value: str = "value") -> DataFrame:
    """One row per input row and entry: the entry's label and its value (a generator, no shuffle).

    Aggregating this long form by label keeps generated code the same size whatever the table width,
    and still combines partially on the map side.
    """
    items = F.array(*[F.struct(F.lit(name).alias(label), expr.alias(value)) for name, expr in entries])
    return df.select(F.inline(items))


def first_tokens(tokens: DataFrame, limit: int) -> DataFrame:
    """The smallest ``limit`` tokens of each column with their counts; each task ranks its own before any moves."""
    w = Window.partitionBy("column_name").orderBy("token")
    return (tokens.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("occurrences"))
            .withColumn("n", F.row_number().over(w)).where(F.col("n") <= limit).drop("n"))


def resolve(df: DataFrame, contract: Contract, flag_tokens: int = 0, stats: Mapping[str, Row] | None = None) -> Resolution:
    """Run the one job that settles int widths and the inferred types of unlisted columns.

    ``stats`` holds ``misfits`` and ``inferred_type`` of columns whose text has been read before, as
    :func:`~ledgerlake.operators.profiling.column_stats` gives them; only other columns are read for this.

    With ``flag_tokens > 0`` a second job also finds, per boolean-kind column, the smallest
    ``flag_tokens`` unknown flag spellings and their counts (in :attr:`Resolution.unknown_flags`). Flags read
    the raw text here; a column that is also int-kind is judged after its int pass, by the caller.
    """
    present = set(df.columns)
    listed = contract.listed
    int_cols = [c for c in contract.of_kind("int") if c in present]
    unlisted = [c for c, t in df.dtypes if t == "string" and c not in listed]
    flag_cols = [c for c in contract.of_kind("boolean") if c in present and "int" not in contract.kinds_of(c)] \
        if flag_tokens else []
    # An int column that is float-kind as well is judged by the text its float pass leaves, which no stats describe.
    found = {c: r for c, r in (stats or {}).items() if contract.kinds_of(c)[:1] != ("float",)}
    if entries := [(c, _stage_text(c, contract.kinds_of(c), "int")) for c in [*int_cols, *unlisted] if c not in found]:
        tests = long_cells(df, entries).withColumn("type", text_type("value")).groupBy("column_name").agg(
            count_misfits("value", "type").alias("misfits"), inferred_type(*inferred_type_tests("type")).alias("inferred_type"))
        found |= {r["column_name"]: r for r in tests.collect()}
    rows = []
    if flag_cols:
        cells = long_cells(df, [(c, col(c)) for c in flag_cols]).where(is_unknown_flag("value"))
        rows = first_tokens(cells.select("column_name", flag_token("value").alias("token")), flag_tokens).collect()
    # A table without rows gives no tests.
    int_types = {c: "bigint" if c not in found or found[c]["misfits"] == 0 else "double" for c in int_cols}
    inferred = {c: found[c]["inferred_type"] if c in found else "string" for c in unlisted}
    unknown = sorted((r["column_name"], r["token"], r["occurrences"]) for r in rows)
    for c in (c for c, t in int_types.items() if t == "double"):
        log.warning("%s: column %r holds values that are not whole 64-bit integers; kept as double",
                    contract.dataset, c)
    return Resolution(int_types, inferred, tuple(unknown))


def array_name(target: str) -> str:
    """Name of the array of values of one type. Normalised headers hold no space, so none can clash with it."""
    return f"read as {target}"


def alike_columns(df: DataFrame, contract: Contract, resolution: Resolution, keys: tuple[str, ...] = ()) -> dict[str, list[str]]:
    """Text columns, apart from ``keys``, that a contract only turns into doubles, bigints or timestamps, by that type."""
    groups: dict[str, list[str]] = {}
    for c, t in df.dtypes:
        kinds = contract.kinds_of(c)
        if t == "string" and c not in keys and kinds in (("float",), ("int",), ("date",)):
            target = {"float": "double", "int": resolution.int_types.get(c, "double"), "date": "timestamp_ntz"}[kinds[0]]
            groups.setdefault(target, []).append(c)
    return groups


def read_alike(columns: list[str], target: str) -> Column:
    """Array of the typed values of text columns that all become ``target``.

    One expression serves all columns: with one for each, the generated code of a wide table is too long to be compiled to
    machine code, and runs several times slower.
    """
    texts = F.array(*map(col, columns))
    if target == "timestamp_ntz":
        return F.transform(F.transform(texts, strip), read_timestamp)
    return F.transform(texts, read_integer if target == "bigint" else read_number)


def contract_columns(df: DataFrame, contract: Contract, resolution: Resolution, keys: tuple[str, ...] = ()) -> list[Column]:
    """The projection that applies a resolved contract, one expression per input column, in input order.

    It reads :func:`alike_columns` from arrays, each named by :func:`array_name`.
    """
    out = []
    place = {c: col(array_name(t))[k] for t, names in alike_columns(df, contract, resolution, keys).items() for k, c in enumerate(names)}
    for c, t in df.dtypes:
        kinds = contract.kinds_of(c)
        if c in place:
            out.append(place[c].alias(c))
        elif kinds:
            value: Column = col(c)
            for k in kinds:
                value = _coerce(value if k == kinds[0] else value.cast("string"), k,
                                resolution.int_types.get(c, "double"))
            out.append(value.alias(c))
        elif c in resolution.inferred:
            out.append(cast_inferred(c, resolution.inferred[c]).alias(c))
        else:
            out.append(col(c))
    return out


def apply_contract(df: DataFrame, contract: Contract, resolution: Resolution | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``contract`` to a text table: one aggregate to resolve types (unless given), one projection.

    ``keys`` are columns that are often read or filtered without the others; each is typed on its own.
    """
    resolution = resolution or resolve(df, contract)
    groups = alike_columns(df, contract, resolution, keys)
    grouped = {c for names in groups.values() for c in names}
    arrays = [read_alike(names, t).alias(array_name(t)) for t, names in groups.items()]
    return df.select(*[col(c) for c in df.columns if c not in grouped], *arrays).select(
        *contract_columns(df, contract, resolution, keys))


def truncate_timestamps(df: DataFrame) -> DataFrame:
    """Truncate every zone-less timestamp column to whole milliseconds, as silver tables store them."""
    return df.select(*[
        truncate_to_millis(c).alias(c) if t == "timestamp_ntz" else col(c) for c, t in df.dtypes
    ])


def int_resolution_report(df: DataFrame, contract: Contract) -> DataFrame:
    """Per int-kind column present: resolved type, values that are not whole or not finite, and null values.

    A long-form aggregate (one group per column), so it can be combined with other datasets' reports
    without leaving Spark.
    """
    int_cols = [c for c in contract.of_kind("int") if c in df.columns]
    if not int_cols:
        return df.sparkSession.createDataFrame(
            [], "dataset string, column_name string, resolved_type string, fractional_values bigint, "
                "null_values bigint")
    cells = long_cells(df, [(c, _stage_text(c, contract.kinds_of(c), "int")) for c in int_cols])
    d = parse_number("value")
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, int_cols))).alias("column_name"))
    counts = cells.groupBy("column_name").agg(
        F.count_if(~fits_bigint("value")).alias("misfits"),
        F.count_if(d.isNotNull() & ~is_whole(d)).alias("fractional_values"),
        F.count_if(d.isNull()).alias("null_values"),
    )
    return names.join(counts, "column_name", "left").na.fill(0).select(
        F.lit(contract.dataset).alias("dataset"),
        "column_name",
        F.when(F.col("misfits") == 0, F.lit("bigint")).otherwise(F.lit("double")).alias("resolved_type"),
        "fractional_values",
        "null_values",
    )


__all__ = [
    "Contract", "Resolution", "apply_contract", "contract_columns", "csv_scan", "flag_stage",
    "int_resolution_report",
    "inferred_type", "inferred_type_tests", "is_finite", "long_cells", "resolve", "truncate_timestamps",
]
