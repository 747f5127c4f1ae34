"""Date and time column functions and calendar tables.

All timestamps are zone-less (``timestamp_ntz``), so the session time zone never shifts a
value. Time of day is carried as text because Spark's ``TIME`` type is off by default; it is
cut from the timestamp's string form instead of ``date_format``, which would apply a zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, fmt: str | None = None) -> Column:
    """Text (or date) to a zone-less timestamp.

    Malformed text such as ``2023-02-30 10:00:00`` raises an error instead of yielding null
    (ANSI mode must be on, which is Spark's default); null stays null.
    """
    col = _col(c)
    return F.to_timestamp_ntz(col, F.lit(fmt)) if fmt else F.to_timestamp_ntz(col)


def strict_parse_timestamp(df: DataFrame, column: str, fmt: str = "yyyy-MM-dd HH:mm:ss"
                           ) -> DataFrame:
    """Replace text ``column`` by its zone-less timestamp; bad text fails naming the column.

    The check is an expression, not a separate pass: a non-null text that does not parse
    raises an error that names ``column``.
    """
    text = F.col(column)
    parsed = F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")
    # try_to_timestamp yields a session-zone timestamp; reparse zone-less for the value itself.
    value = F.to_timestamp_ntz(text, F.lit(fmt))
    checked = F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed timestamp in column {column}: "), text))
        .cast("timestamp_ntz"),
    ).otherwise(value)
    return df.withColumn(column, checked)


def required(column: str) -> Column:
    """``column`` itself, failing the query with a message naming it where it is null.

    The check runs inside the query's own pass, so no separate counting job is needed.
    """
    c = F.col(column)
    return F.when(c.isNull(), F.raise_error(F.lit(f"column {column} holds a missing value"))
                  ).otherwise(c)


def time_of_day(c: str | Column) -> Column:
    """``HH:mm:ss`` of a zone-less timestamp, with a fraction only when it has one."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 12, 15)


def date_parts(df: DataFrame, date_col: str, day_col: str, month_col: str, year_col: str
               ) -> DataFrame:
    """Set day of month, month and year columns from ``date_col`` (overwriting same names)."""
    d = F.col(date_col)
    return (df.withColumn(day_col, F.dayofmonth(d))
            .withColumn(month_col, F.month(d))
            .withColumn(year_col, F.year(d)))


def split_timestamp(df: DataFrame, ts_col: str, date_col: str, time_col: str, day_col: str,
                    month_col: str, year_col: str) -> DataFrame:
    """Timestamp to date and time of day, then :func:`date_parts` of that date."""
    ts = F.col(ts_col).cast("timestamp_ntz")
    out = df.withColumn(date_col, ts.cast("date")).withColumn(time_col, time_of_day(ts))
    return date_parts(out, date_col, day_col, month_col, year_col)


def year_bounds(df: DataFrame, ts_col: str) -> DataFrame:
    """One row: smallest and largest calendar year of ``ts_col`` (nulls on empty input)."""
    year = F.year(F.col(ts_col).cast("timestamp_ntz"))
    return df.agg(F.min(year).alias("min_year"), F.max(year).alias("max_year"))


def date_range(bounds: DataFrame, start_col: str, end_col: str, out_col: str = "day"
               ) -> DataFrame:
    """One row per day from ``start_col`` to ``end_col`` inclusive, for each bounds row.

    A row whose start is after its end (or has a null bound) gives no days. The days are
    generated from the bounds rows, so the table never passes through the driver.
    """
    s, e = F.col(start_col).cast("date"), F.col(end_col).cast("date")
    valid = bounds.filter(s.isNotNull() & e.isNotNull() & (s <= e))
    return valid.select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).alias(out_col))


def full_year_calendar(df: DataFrame, ts_col: str, out_col: str = "calendar_date") -> DataFrame:
    """Every day from 1 January of the first year of ``ts_col`` to 31 December of the last."""
    yb = year_bounds(df, ts_col).select(
        F.make_date(F.col("min_year"), F.lit(1), F.lit(1)).alias("_start"),
        F.make_date(F.col("max_year"), F.lit(12), F.lit(31)).alias("_end"))
    return date_range(yb, "_start", "_end", out_col)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds (with fractions) from ``start`` to ``end`` as their clocks read, whatever the
    session's time zone: zone-less timestamps know no clock changes."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    gap = end - start
    return (F.extract(F.lit("DAY"), gap).cast("long") * 86_400 + F.extract(F.lit("HOUR"), gap) * 3_600
            + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap))


def clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970 to ``ts`` as its clock reads, whatever the session's time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (seconds_between(epoch, _col(ts).cast("timestamp_ntz")) * 1_000_000).cast("long")
