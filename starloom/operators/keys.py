"""Gap-free positional keys and running totals that scale.

A global ``row_number()`` moves every row into one task, and ``monotonically_increasing_id``
leaves gaps. Both operators here work in bounded pieces instead: rows are cut into blocks of
consecutive positions (``position div block_rows``); one small aggregate gives each block's
total and, through a window over the block totals, the block's base; a window inside each block
gives the offset within it. The block windows never hold more than ``block_rows`` rows, however
the values are skewed, and the whole computation is deterministic, so a lost task recomputes the
same numbers.

``position`` must be a non-negative integer that is unique within each partition group, such
as the source ordinal ``_ord``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import ORD

BLOCK_ROWS = 1 << 20


class DuplicateKeyError(ValueError):
    """A natural key that must be unique repeats."""

    def __init__(self, column: str, surplus: int, table: str | None = None):
        where = f" in {table}" if table else ""
        super().__init__(
            f"column {column!r}{where} is not unique: {surplus} rows repeat an earlier value")
        self.column = column
        self.surplus = surplus


class MissingValueError(ValueError):
    """A column that must be filled holds nulls."""

    def __init__(self, column: str, count: int, table: str | None = None):
        where = f" in {table}" if table else ""
        super().__init__(f"column {column!r}{where} holds {count} missing values")
        self.column = column
        self.count = count


def running_total(df: DataFrame, name: str, position: str, weight: Column | None = None,
                  partition_by: Sequence[str] = (), inclusive: bool = True,
                  block_rows: int = BLOCK_ROWS, how: str = "sum") -> DataFrame:
    """Add ``name``: the sum (``how="sum"``) or maximum (``how="max"``) of ``weight``
    (default 1) over rows up to this one along ``position`` within ``partition_by`` groups;
    ``inclusive=False`` stops before the row (a row with nothing before it gets 0 for a sum
    and null for a maximum).

    Partition columns must not be null. With the default weight and ``inclusive=True`` the
    result is the 1-based row number.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"how must be 'sum' or 'max', not {how!r}")
    agg = F.sum if how == "sum" else F.max
    parts = list(partition_by)
    if weight is None:
        w = F.lit(1).cast("long")
    else:
        w = weight.cast("long") if how == "sum" else weight
    keyed = (df.withColumn("_rt_blk", F.expr(f"`{position}` div {int(block_rows)}"))
             .withColumn("_rt_w", w))
    totals = keyed.groupBy(*parts, "_rt_blk").agg(agg("_rt_w").alias("_rt_tot"))
    earlier = Window.partitionBy(*parts).orderBy("_rt_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    base = agg("_rt_tot").over(earlier)
    bases = totals.select(
        *[F.col(p).alias(f"_rt_p{i}") for i, p in enumerate(parts)], "_rt_blk",
        (F.coalesce(base, F.lit(0)) if how == "sum" else base).alias("_rt_base"))
    last = 0 if inclusive else -1
    inside = Window.partitionBy(*parts, "_rt_blk").orderBy(position).rowsBetween(
        Window.unboundedPreceding, last)
    within = agg("_rt_w").over(inside)
    running = keyed.withColumn(
        "_rt_in", F.coalesce(within, F.lit(0)) if how == "sum" else within)
    cond = [running["_rt_blk"] == bases["_rt_blk"]] + [
        running[p] == bases[f"_rt_p{i}"] for i, p in enumerate(parts)]
    joined = running.join(bases, cond, "inner")
    combined = (F.col("_rt_base") + F.col("_rt_in") if how == "sum"
                else F.greatest(F.col("_rt_base"), F.col("_rt_in")))
    out = joined.withColumn(name, combined)
    return out.drop("_rt_blk", "_rt_w", "_rt_in", "_rt_base",
                    *[f"_rt_p{i}" for i in range(len(parts))]).select(*df.columns, name)


def positional_key(df: DataFrame, name: str, position: str = ORD, dense: bool = False,
                   partition_by: Sequence[str] = (), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Prepend ``name`` = 1..N in ``position`` order (within ``partition_by`` groups).

    ``dense=True`` states that ``position`` already runs 0..N-1 without gaps (an unfiltered
    source ordinal), so the key is ``position + 1`` and no work is needed.
    """
    if dense and not partition_by:
        keyed = df.withColumn(name, (F.col(position) + 1).cast("long"))
    else:
        keyed = running_total(df, name, position, partition_by=partition_by,
                              block_rows=block_rows)
    return keyed.select(name, *[c for c in df.columns if c != name])


def duplicate_surplus(df: DataFrame, column: str) -> DataFrame:
    """One row, ``duplicates`` = rows minus distinct values of ``column`` (null is a value).

    Computed as a grouped count, so partial aggregation collapses hot values before the shuffle.
    """
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long")
                         .alias("duplicates"))


def require_unique(df: DataFrame, column: str, table: str | None = None) -> None:
    """Raise :class:`DuplicateKeyError` if ``column`` repeats (null counts as a value)."""
    surplus = duplicate_surplus(df, column).first()["duplicates"]
    if surplus:
        raise DuplicateKeyError(column, int(surplus), table)


def guarded_positional_key(df: DataFrame, natural_key: str, name: str, position: str = ORD,
                           dense: bool = False) -> DataFrame:
    """:func:`positional_key`, only if ``natural_key`` is unique; otherwise raise."""
    require_unique(df, natural_key)
    return positional_key(df, name, position=position, dense=dense)
