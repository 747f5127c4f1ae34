"""Projection, missing-value and deduplication operators.

"Missing" means SQL NULL, and also NaN in a floating-point column. Empty or blank text is a
value. Operators that keep "the first row" mean first in source order, carried by ``_ord``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import ORD


def _names(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown}; the table has {df.columns}")


def select_columns(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Keep exactly ``columns`` in the given order; an unknown name is an error."""
    cols = _names(columns)
    _require_columns(df, cols)
    return df.select(*cols)


def drop_columns(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Drop one column or a list; unlike ``DataFrame.drop`` an unknown name is an error."""
    cols = _names(columns)
    _require_columns(df, cols)
    return df.drop(*cols)


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN when the column is floating point."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is missing."""
    return df.filter(is_missing(df, column))


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is present."""
    return df.filter(~is_missing(df, column))


def quarantine_side(df: DataFrame, rules: Sequence[tuple[str, str]],
                    valid_label: str = "valid") -> Column:
    """Label of the first rule ``(column, label)`` whose column is missing, else valid."""
    expr = F.lit(valid_label)
    for column, label in reversed(list(rules)):
        expr = F.when(is_missing(df, column), F.lit(label)).otherwise(expr)
    return expr


def quarantine_split(df: DataFrame, rules: Sequence[tuple[str, str]],
                     drop: str | Sequence[str] | None = None, side_col: str = "_side"
                     ) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Drop ``drop`` columns, then split rows into (valid, {label: rejects}).

    Rules are chained: a row goes to the first rule whose column is missing. Every side is
    returned, possibly empty. The side is decided once per row in one expression, and each
    output is a filter of the same labelled parent, so callers that cache or write the parent
    read the input once.
    """
    base = drop_columns(df, drop) if drop else df
    labelled = base.withColumn(side_col, quarantine_side(base, rules))
    valid = labelled.filter(F.col(side_col) == "valid").drop(side_col)
    rejects = {label: labelled.filter(F.col(side_col) == label).drop(side_col)
               for _, label in rules}
    return valid, rejects


def fill_zero_int(df: DataFrame, column: str) -> Column:
    """Missing becomes 0; other values are truncated toward zero to an int."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        c = F.nanvl(c, F.lit(0.0))
    # Casting a double to int truncates toward zero (500.9 -> 500, -0.5 -> 0).
    return F.coalesce(c, F.lit(0)).cast("int")


def fill_and_cast_int(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """:func:`fill_zero_int` over one column or a list, in place."""
    out = df
    for column in _names(columns):
        out = out.withColumn(column, fill_zero_int(df, column))
    return out


def any_missing(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: (table_name, column_name, has_missing); false on an empty table."""
    data_cols = [c for c in df.columns if c != ORD]
    flags = df.agg(*[F.coalesce(F.bool_or(is_missing(df, c)), F.lit(False)).alias(f"m{i}")
                     for i, c in enumerate(data_cols)])
    return _unpivot(flags, table_name, data_cols, "has_missing")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: (table_name, column_name, rows, nulls) in one pass over the table."""
    data_cols = [c for c in df.columns if c != ORD]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(is_missing(df, c)).alias(f"m{i}")
                      for i, c in enumerate(data_cols)])
    stack = _unpivot(counts, table_name, data_cols, "nulls", keep=["_rows"])
    return stack.select("table_name", "column_name", F.col("_rows").alias("rows"), "nulls")


def _unpivot(one_row: DataFrame, table_name: str, columns: Sequence[str], value_name: str,
             keep: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias(value_name))
                      for i, c in enumerate(columns)])
    return one_row.select(*keep, F.inline(pairs)).select(
        F.lit(table_name).alias("table_name"), "column_name", value_name, *keep)


def duplicate_count(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """(table_name, key_column, duplicates): rows beyond the first per key value."""
    from .keys import duplicate_surplus
    return duplicate_surplus(df, key).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "duplicates")


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, rows, distinct_rows, repeated) over rows equal in every data column."""
    data_cols = [c for c in df.columns if c != ORD]
    per_row = df.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def distinct_first_seen(df: DataFrame, column: str, rank_col: str = "first_seen",
                        position: str = ORD) -> DataFrame:
    """Distinct values of ``column`` (null is one) numbered 1.. in order of first appearance."""
    from .keys import positional_key
    firsts = df.groupBy(column).agg(F.min(position).alias("_first"))
    keyed = positional_key(firsts, rank_col, position="_first")
    return keyed.select(column, rank_col)


def dedup_keep_first(df: DataFrame, key: str | Sequence[str], position: str = ORD) -> DataFrame:
    """The whole first row (by ``position``) per key value; null is a key value.

    ``min`` over a struct led by the position picks the earliest row as one unit, so no row
    is ever a mix of several; it is an ordinary aggregate, so hot keys collapse map-side.
    """
    keys = _names(key)
    rest = [c for c in df.columns if c not in keys and c != position]
    firsts = df.groupBy(*keys).agg(F.min(F.struct(position, *rest)).alias("_first"))
    return firsts.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [position, *rest]]
                         ).select(*df.columns)


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows equal in every data column merged into one (the earliest ``_ord`` kept if any)."""
    if ORD in df.columns:
        data_cols = [c for c in df.columns if c != ORD]
        return df.groupBy(*data_cols).agg(F.min(ORD).alias(ORD)).select(*df.columns)
    return df.distinct()
