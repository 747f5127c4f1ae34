"""The sales fact laid out so that filters on date or on product read a small share of its files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage_table

DATE, PRODUCT = "order_purchase_date", "id_product"
LEAST_TILES = 144
TILE_ROWS = 5_000_000


def _interval(value: Column, bounds: Column) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``."""
    return F.size(F.filter(bounds, lambda b: b < value))


def _interleaved(x: Column, y: Column, bits: int) -> Column:
    """The place of tile (x, y) on a Z-shaped curve, on which near tiles stay near."""
    return sum(F.getbit(value, F.lit(i)).cast("long") * (1 << (2 * i + j))
               for i in range(bits) for j, value in enumerate((y, x)))


def write_clustered(sales: DataFrame, path: str) -> None:
    """Write ``sales``, with its purchase date and product, as one file per tile (or a few, for large ones).

    The dates are cut into strips of equal size and each strip by product into tiles of equal size, so a
    date lies in one strip or two and a product in one tile or two of each strip, however skewed both
    are. Tiles are numbered along a Z-shaped curve. Rows without a date form part of the first strip.
    """
    rows = stage_table(sales, "sales")
    side = math.ceil(math.sqrt(max(LEAST_TILES, rows.count() / TILE_ROWS)))
    cuts = [i / side for i in range(1, side)]
    day = F.coalesce(F.unix_date(DATE), F.lit(0))
    dates = rows.agg(F.percentile_approx(day, cuts, 100 * side)).first()[0] or []
    strips = rows.withColumn("strip", _interval(day, F.lit(dates).cast("array<int>")))
    products = strips.groupBy("strip").agg(F.percentile_approx(PRODUCT, cuts, 100 * side).alias("products"))
    tile = _interleaved(F.col("strip"), _interval(F.col(PRODUCT), F.col("products")), side.bit_length())
    (strips.join(F.broadcast(products), "strip").withColumn("tile", tile).drop("strip", "products")
     .repartition("tile").write.partitionBy("tile").option("maxRecordsPerFile", 2 * TILE_ROWS).parquet(path))


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The rows as written; filters on date and product skip files by their statistics."""
    return spark.read.parquet(path).drop("tile")


def file_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Per file: its name below ``path``, rows, and the first and last date and product."""
    name = F.regexp_extract(F.input_file_name(), "[^/]+/[^/]+$", 0)
    return spark.read.parquet(path).select(name.alias("file"), DATE, PRODUCT).groupBy("file").agg(
        F.count("*").cast("long").alias("rows"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"),
        F.min(PRODUCT).alias("first_product"), F.max(PRODUCT).alias("last_product"))
