"""Single-column equi-joins with the semantics of a data-frame merge.

``equi_join`` matches null keys to each other (``<=>``), outputs the join column once, and
renames other clashing columns with ``_x`` / ``_y`` suffixes. Join strategy is left to
Catalyst and adaptive execution: a side that turns out small at run time is broadcast, and
skewed partitions of a sort-merge join are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = {"left", "right", "inner", "outer", "full", "left_outer", "right_outer",
              "full_outer"}


def equi_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner",
              null_safe: bool = True, suffixes: tuple[str, str] = ("_x", "_y"),
              right_skewed: bool = False) -> DataFrame:
    """Join on one shared column; columns: key, other left columns, other right columns.

    ``right_skewed`` plans a left join as (inner join) UNION ALL (left anti join, padded with
    nulls). Adaptive execution can split a skewed partition of either side of an inner join
    but only the preserved side of an outer join, so this form keeps a hot key of the right
    side from landing in one task.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unsupported join type {how!r}; use one of {sorted(JOIN_TYPES)}")
    for side, df in (("left", left), ("right", right)):
        if on not in df.columns:
            raise ValueError(f"join column {on!r} is not a column of the {side} table")
    lrest = [c for c in left.columns if c != on]
    rrest = [c for c in right.columns if c != on]
    clash = set(lrest) & set(rrest)
    lsel = [F.col(on).alias("_jl_key")] + [
        F.col(c).alias(c + suffixes[0] if c in clash else c) for c in lrest]
    rsel = [F.col(on).alias("_jr_key")] + [
        F.col(c).alias(c + suffixes[1] if c in clash else c) for c in rrest]
    lt, rt = left.select(*lsel), right.select(*rsel)
    cond = lt["_jl_key"].eqNullSafe(rt["_jr_key"]) if null_safe else (
        lt["_jl_key"] == rt["_jr_key"])
    if right_skewed and how in ("left", "left_outer"):
        matched = lt.join(rt, cond, "inner")
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in rt.schema.fields]
        unmatched = lt.join(rt, cond, "left_anti").select(*lt.columns, *nulls)
        joined = matched.select(*lt.columns, *rt.columns).unionByName(unmatched)
    else:
        joined = lt.join(rt, cond, how)
    if how in ("right", "right_outer"):
        key = F.col("_jr_key")
    elif how in ("inner", "left", "left_outer"):
        key = F.col("_jl_key")
    else:
        key = F.coalesce(F.col("_jl_key"), F.col("_jr_key"))
    out_l = [c + suffixes[0] if c in clash else c for c in lrest]
    out_r = [c + suffixes[1] if c in clash else c for c in rrest]
    return joined.select(key.alias(on), *out_l, *out_r)


def projected_join(left: DataFrame, right: DataFrame, on: str, how: str = "left",
                   right_columns: Sequence[str] | None = None, null_safe: bool = True,
                   right_skewed: bool = False) -> DataFrame:
    """:func:`equi_join` taking only ``right_columns`` (which must hold ``on``) from the right."""
    if right_columns:
        cols = list(right_columns)
        if on not in cols:
            raise ValueError(f"the right-side column list must hold the join column {on!r}")
        right = right.select(*cols)
    return equi_join(left, right, on, how, null_safe=null_safe, right_skewed=right_skewed)


def key_lookup(rows: DataFrame, dimension: DataFrame, natural_key: str, surrogate_key: str,
               how: str = "left") -> DataFrame:
    """Attach ``surrogate_key`` of the dimension row with the same ``natural_key`` (null-safe).

    The dimension holds one row per natural key, so the join never multiplies rows; a hot
    natural key on the ``rows`` side is handled by adaptive skew splitting or a broadcast of
    the dimension when it is small.
    """
    dim = dimension.select(F.col(natural_key).alias("_lk_key"), surrogate_key)
    joined = rows.join(dim, rows[natural_key].eqNullSafe(dim["_lk_key"]), how)
    return joined.drop("_lk_key")
