"""Streaming jobs resume from saved progress without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from starloom.streaming.ingest import (
    append_to_table,
    daily_counts_stream,
    dedup_stream_to_table,
    parquet_stream,
    stream_csv_to_table,
    unpaid_orders,
)

SCHEMA = T.StructType([T.StructField("order_id", T.StringType()),
                       T.StructField("n", T.IntegerType()),
                       T.StructField("ts", T.TimestampNTZType())])


def _write_csv(path: str, rows: list[tuple]) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write("order_id,n,ts\n")
        for oid, n, ts in rows:
            f.write(f"{oid},{'' if n is None else n},{ts:%Y-%m-%d %H:%M:%S}\n")


def _rows(i: int) -> list[tuple]:
    base = dt.datetime(2022, 1, 1) + dt.timedelta(days=i)
    return [(f"o{i}-{j}", None if j == 0 else j, base + dt.timedelta(hours=j)) for j in range(3)]


def test_csv_files_land_exactly_once_across_restart(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    os.makedirs(landing)
    for i in range(4):
        _write_csv(f"{landing}/f{i:02d}.csv", _rows(i))
    stream_csv_to_table(spark, landing, SCHEMA, target, ckpt).awaitTermination()
    for i in range(4, 10):
        _write_csv(f"{landing}/f{i:02d}.csv", _rows(i))
    stream_csv_to_table(spark, landing, SCHEMA, target, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == sorted(r for i in range(10) for r in _rows(i))


def _parquet_batches(spark, folder: str, batches: list[list[tuple]], start: int) -> None:
    for k, rows in enumerate(batches):
        (spark.createDataFrame(rows, SCHEMA).coalesce(1).write
         .parquet(f"{folder}/staging-{start + k}"))
        [part] = [p for p in os.listdir(f"{folder}/staging-{start + k}")
                  if p.endswith(".parquet")]
        os.rename(f"{folder}/staging-{start + k}/{part}",
                  f"{folder}/landing/b{start + k:03d}.parquet")


def test_dedup_drops_resent_rows_across_batches_and_restart(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    batches = [_rows(i) for i in range(6)]
    batches = [b + batches[i - 1][:1] if i else b for i, b in enumerate(batches)]  # re-sends
    _parquet_batches(spark, scratch, batches[:3], 0)
    stream = parquet_stream(spark, f"{scratch}/landing", SCHEMA)
    dedup_stream_to_table(stream, ["order_id"], f"{scratch}/t", f"{scratch}/c").awaitTermination()
    _parquet_batches(spark, scratch, batches[3:] + [_rows(0)], 3)
    stream = parquet_stream(spark, f"{scratch}/landing", SCHEMA)
    dedup_stream_to_table(stream, ["order_id"], f"{scratch}/t", f"{scratch}/c").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect())
    assert got == sorted(r for i in range(6) for r in _rows(i))


def test_daily_counts_include_late_rows(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    early = [_rows(i) for i in range(5)]
    late = [[(f"late{i}", 1, dt.datetime(2022, 1, 1, 5))] for i in range(3)]
    _parquet_batches(spark, scratch, early, 0)
    stream = parquet_stream(spark, f"{scratch}/landing", SCHEMA)
    daily_counts_stream(stream, "ts", f"{scratch}/t", f"{scratch}/c").awaitTermination()
    _parquet_batches(spark, scratch, late, 5)
    stream = parquet_stream(spark, f"{scratch}/landing", SCHEMA)
    daily_counts_stream(stream, "ts", f"{scratch}/t", f"{scratch}/c").awaitTermination()
    got = {r.purchase_date: r.orders for r in spark.read.parquet(f"{scratch}/t").collect()}
    assert got[dt.date(2022, 1, 1)] == 6
    assert sum(got.values()) == 18


def test_unpaid_orders_wait_for_late_payments(spark, scratch):
    os.makedirs(f"{scratch}/orders"), os.makedirs(f"{scratch}/payments")
    day = dt.datetime(2024, 5, 1)
    orders = [[("paid", day), ("late", day)], [("early", day), ("never", day + dt.timedelta(days=3))],
              [("end", day + dt.timedelta(days=90))], [("end", day + dt.timedelta(days=90))]]
    # Payments of the first orders come batches later, in no order of time.
    payments = [[("early", day + dt.timedelta(hours=1)), ("unknown", day)], [("late", day + dt.timedelta(hours=37))],
                [("paid", day + dt.timedelta(hours=36)), ("paid", day + dt.timedelta(hours=36)), ("paid", None)],
                [("end", day + dt.timedelta(days=90))]]

    def run(batches: range) -> None:
        for name, rows, column in (("orders", orders, "order_purchase_timestamp"), ("payments", payments, "paid_at")):
            for i in batches:
                df = spark.createDataFrame(rows[i], f"order_id string, {column} timestamp_ntz").coalesce(1)
                df.write.parquet(f"{scratch}/staging-{name}-{i}")
                [part] = [p for p in os.listdir(f"{scratch}/staging-{name}-{i}") if p.endswith(".parquet")]
                os.rename(f"{scratch}/staging-{name}-{i}/{part}", f"{scratch}/{name}/b{i}.parquet")
        streams = [parquet_stream(spark, f"{scratch}/{name}", spark.read.parquet(f"{scratch}/{name}").schema)
                   for name in ("orders", "payments")]
        append_to_table(unpaid_orders(*streams, 36, "30 days"), f"{scratch}/t", f"{scratch}/c").awaitTermination()

    run(range(2))
    assert spark.read.parquet(f"{scratch}/t").count() == 0
    run(range(2, 4))
    # One more micro-batch lets the time that the last rows brought take effect.
    orders.append(orders[-1]), payments.append(payments[-1])
    run(range(4, 5))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect())
    assert got == [("late", day, day + dt.timedelta(hours=36)),
                   ("never", day + dt.timedelta(days=3), day + dt.timedelta(days=3, hours=36))]
