"""Streaming jobs: files land in two waves and the query restarts from its checkpoint."""

import datetime as dt
import os
import tempfile

from tillbook.sources.raw import RAW_SCHEMAS
from tillbook.streaming import sales


def wave(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["sales_txn"]).coalesce(1).write.parquet(os.path.join(folder, name))


def line(tx, day, store, price, loaded):
    return (tx, f"2024-01-{day:02d}", "P1", "C1", store, 1.0, price, 0.0, None, "N", None, loaded)


def test_ingest_restart_drops_replays_only(spark):
    src = tempfile.mkdtemp(prefix="tillbook-src-")
    work = tempfile.mkdtemp(prefix="tillbook-stream-")
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 5)
    # Made-up sale lines: an exact replay, and a later version of T2 with a return.
    first = [line("T1", 1, "S1", 10.0, t1), line("T1", 1, "S1", 10.0, t1), line("T2", 1, "S2", 5.0, t1),
             line(None, 1, "S1", 1.0, t1)]
    # T4 was loaded long before the newest row seen, and still counts.
    later = [line("T2", 1, "S2", 5.0, t2), line("T3", 2, "S1", 7.5, t2)]
    late = [line("T4", 2, "S1", 3.0, t1), line("T3", 2, "S1", 7.5, t2)]
    target, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    wave(spark, src, "w1", first)
    sales.start_sales_ingest(spark, src, target, ck).awaitTermination()
    wave(spark, src, "w2", later)
    sales.start_sales_ingest(spark, src, target, ck).awaitTermination()
    wave(spark, src, "w3", late)
    sales.start_sales_ingest(spark, src, target, ck).awaitTermination()
    got = sorted((r.transaction_id, r.loaded_at) for r in spark.read.parquet(target).collect())
    assert got == [("T1", t1), ("T2", t1), ("T2", t2), ("T3", t2), ("T4", t1)]


def test_ingest_keeps_no_state_and_a_batch_can_run_again(spark):
    src = tempfile.mkdtemp(prefix="tillbook-src-")
    work = tempfile.mkdtemp(prefix="tillbook-stream-")
    target, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 3, 5)
    # Made-up sale lines: T1 comes again with a later wave, once as it was and once with a discount spelled differently.
    first, again = line("T1", 1, "S1", 10.0, t1), line("T2", 2, "S1", 4.0, t2)
    spelled = [(*first[:7], discount, *first[8:]) for discount in (0.15, 15.0)]
    wave(spark, src, "w1", [first, spelled[0]])
    sales.start_sales_ingest(spark, src, target, ck).awaitTermination()
    wave(spark, src, "w2", [first, *spelled, again, again])
    sales.start_sales_ingest(spark, src, target, ck).awaitTermination()
    # As after a stop between writing the second batch and noting it as done.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(ck, "commits", name))
    sales.start_sales_ingest(spark, src, target, ck).awaitTermination()
    lines = sales.staged_lines(spark, target)
    assert lines.columns[0] == "transaction_id" and lines.columns[-1] == "loaded_at" and len(lines.columns) == 13
    got = sorted((r.transaction_id, str(r.discount)) for r in lines.collect())
    assert got == [("T1", "0.000000"), ("T1", "0.150000"), ("T1", "0.150000"), ("T2", "0.000000")]
    assert not os.path.exists(os.path.join(ck, "state"))


def test_daily_revenue_counts_late_lines(spark):
    src = tempfile.mkdtemp(prefix="tillbook-src-")
    work = tempfile.mkdtemp(prefix="tillbook-stream-")
    target, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    wave(spark, src, "w1", [line("T1", 1, "S1", 10.0, dt.datetime(2024, 1, 2))])
    sales.start_daily_revenue(spark, src, target, ck).awaitTermination()
    # A line for the same day arriving three months later still counts.
    wave(spark, src, "w2", [line("T9", 1, "S1", 2.25, dt.datetime(2024, 4, 2)),
                            line("T8", 1, None, 1.0, dt.datetime(2024, 4, 2))])
    sales.start_daily_revenue(spark, src, target, ck).awaitTermination()
    got = sorted((str(r.order_date), r.store_id or "", r.lines, str(r.revenue_net))
                 for r in spark.read.parquet(target).collect())
    assert got == [("2024-01-01", "", 1, "1.00"), ("2024-01-01", "S1", 2, "12.25")]


def test_landing_stream_takes_each_file_once(spark):
    import time

    from tillbook.streaming import landing as landing_stream

    root = tempfile.mkdtemp(prefix="tillbook-landing-stream-")
    work = tempfile.mkdtemp(prefix="tillbook-stream-")
    header = "TransactionID,OrderDate,ProductID,CustomerID,StoreID,Quantity,UnitPrice,DiscountPct,ReturnDate,ReturnFlag,ShipCost\n"

    def put(rel, data):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
        time.sleep(0.02)

    # Made-up exports: a partial file, a note, an empty file and a latin-1 file.
    put("a/_partial.csv", (header + "T1,2024-01-01,P1,C1,S1,1,2.5,NA,,N,\n").encode())
    put("a/notes.txt", b"hello\n")
    put("a/empty.csv", b"")
    target, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    landing_stream.start_landing_ingest(spark, root, target, ck).awaitTermination()
    put("b/later.csv", (header + 'T2,2024-01-02,P2,C2,S2,2,"3",0.1,,Y,1.5\n').encode("latin-1"))
    put("c/copy/_partial.csv", (header + "T1,2024-01-01,P1,C1,S1,1,2.5,NA,,N,\n").encode())
    # It appears late with an old time stamp.
    put("a/0.csv", (header + "T0,2024-01-01,P1,C1,S1,1,1.5,NA,,N,\n").encode())
    os.utime(os.path.join(root, "a/0.csv"), (1_000_000_000, 1_000_000_000))
    landing_stream.start_landing_ingest(spark, root, target, ck).awaitTermination()
    landing_stream.start_landing_ingest(spark, root, target, ck).awaitTermination()
    got = sorted((r.file_path, r.TransactionID, r.UnitPrice) for r in landing_stream.landed_records(spark, target).collect())
    assert got == [("a/0.csv", "T0", 1.5), ("a/_partial.csv", "T1", 2.5), ("b/later.csv", "T2", 3.0), ("c/copy/_partial.csv", "T1", 2.5)]
    assert [r.file_path for r in landing_stream.landing_failures(spark, target).collect()] == ["a/empty.csv"]
    # One file is only touched, one was still being written at first, and one is empty by now.
    os.utime(os.path.join(root, "b/later.csv"))
    put("a/0.csv", (header + "T0,2024-01-01,P1,C1,S1,1,1.5,NA,,N,\nT5,2024-01-01,P1,C1,S1,1,5,NA,,N,\n").encode())
    put("c/copy/_partial.csv", b"")
    put("a/empty.csv", (header + "T6,2024-01-01,P1,C1,S1,1,6,NA,,N,\n").encode())
    landing_stream.start_landing_ingest(spark, root, target, ck).awaitTermination()
    got = sorted((r.file_path, r.TransactionID) for r in landing_stream.landed_records(spark, target).collect())
    assert got == [("a/0.csv", "T0"), ("a/0.csv", "T5"), ("a/_partial.csv", "T1"), ("a/empty.csv", "T6"), ("b/later.csv", "T2")]
    assert [r.file_path for r in landing_stream.landing_failures(spark, target).collect()] == ["c/copy/_partial.csv"]
