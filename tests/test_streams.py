"""Stream jobs equal their batch forms, in one batch, in many, and across a restart."""

import json
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderly.operators import words as W
from orderly.plans import messages as PM
from orderly.plans import orders as O
from orderly.plans import sensors as SN
from orderly.plans import sessions as SS
from orderly.plans import streams as ST
from orderly.plans import text as T
from orderly.sources.tables import MESSAGE_TABLES
from orderly.streaming import io
from orderly.streaming.io import ENVELOPE, kafka_envelope, latest_per_key, stream_table
from tests.helpers import MESSAGES, assert_same_rows, spark_rows, write_tables


def _rows(df, cols):
    return spark_rows(df.select(*cols))


def _split_by_seq(src, names, parts):
    """Copy each table into ``parts`` files on common ``seq`` bounds: file i of every topic
    holds the same arrival range, one file per micro-batch."""
    import pyarrow.compute as pc

    d = tempfile.mkdtemp(prefix="orderly-stream-")
    tables = {n: pq.read_table(os.path.join(src, f"{n}.parquet")) for n in names}
    seqs = sorted(s for t in tables.values() for s in t.column("seq").to_pylist())
    cuts = [seqs[len(seqs) * i // parts] for i in range(1, parts)]
    bounds = [None, *cuts, None]
    for n, t in tables.items():
        for i in range(parts):
            m = pc.greater_equal(t.column("seq"), bounds[i]) if bounds[i] is not None else None
            if bounds[i + 1] is not None:
                m2 = pc.less(t.column("seq"), bounds[i + 1])
                m = m2 if m is None else pc.and_(m, m2)
            part = t if m is None else t.filter(m)
            pq.write_table(part, os.path.join(d, f"{n}-{i}.parquet"))
    return d


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def small(data_root, request):
    return os.path.join(data_root, request.param)


def test_sensor_stream_equals_batch(spark, small, tmp_path):
    got = ST.sensor_rolling_average(spark, small, work=str(tmp_path))
    want = SN.sensor_rolling_average_batch(spark, small)
    cols = ["seq", "sensor_id", "value", "ts_ms", "average", "n_values"]
    assert_same_rows(_rows(got, cols), _rows(want, cols))
    r = got.orderBy("seq").first()
    assert r.message == f"Sensor {r.sensor_id} - Average: {r.average} (based on {r.n_values} values)"
    q = spark.read.parquet(str(tmp_path / "quarantine" / "sensor_messages"))
    assert q.count() + got.count() == spark.read.parquet(os.path.join(small, "sensor_messages.parquet")).count()


def test_session_stream_equals_batch(spark, small, tmp_path):
    got = ST.user_session_tracking(spark, small, work=str(tmp_path))
    want = SS.user_session_events_batch(spark, small).where(F.col("kind") != "timeout")
    assert_same_rows(_rows(got, ["user_id", "kind", "seq", "n_events"]), spark_rows(want))


def test_enrichment_stream_equals_batch(spark, small, tmp_path):
    got = ST.order_enrichment(spark, small, work=str(tmp_path))
    orders = got.where(F.col("kind") != "registered").select(
        "seq", "order_id", "customer_id", "amount", F.col("kind").alias("status"), "name", "email")
    assert_same_rows(spark_rows(orders), spark_rows(O.order_enrichment_batch(spark, small)))
    n_reg = got.where(F.col("kind") == "registered").count()
    assert n_reg == PM.decode_customer_updates(spark, small, quarantine_path=str(tmp_path / "q")).count()


def test_counts_and_windows_equal_batch(spark, small, tmp_path):
    ev = PM.user_events(spark, small)
    got = ST.stream_event_type_counts(spark, small, work=str(tmp_path / "a"))
    assert_same_rows(spark_rows(got), spark_rows(ev.groupBy("user_id", "event_type").count()))
    got = ST.stream_event_windows(spark, small, work=str(tmp_path / "b"))
    w = ev.groupBy("event_type", F.window("event_time", "5 minutes").alias("w")).count()
    assert_same_rows(spark_rows(got), spark_rows(w.select("event_type", "w.start", "w.end", "count")))
    got = ST.stream_sliding_event_windows(spark, small, work=str(tmp_path / "c"))
    w = ev.groupBy("event_type", F.window("event_time", "10 minutes", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
    assert_same_rows(spark_rows(got), spark_rows(w.select("event_type", "w.start", "w.end", "n", "u")))
    got = ST.stream_word_count(spark, small, work=str(tmp_path / "d"))
    assert_same_rows(spark_rows(got), spark_rows(W.word_count(T.lines(spark, small))))


def test_session_summary_stream_equals_batch(spark, small, tmp_path):
    got = ST.stream_session_summary(spark, small, work=str(tmp_path))
    assert_same_rows(spark_rows(got), spark_rows(SS.user_session_summary(spark, small)))


def test_raw_ingest_keeps_every_message(spark, small, tmp_path):
    got = ST.raw_message_ingest(spark, small, work=str(tmp_path))
    want = None
    for t in MESSAGE_TABLES:
        df = spark.read.parquet(os.path.join(small, f"{t}.parquet")).select(
            F.lit(t).alias("topic"), "seq", "part_no", "msg_offset", F.col("msg_time").cast("timestamp"),
            "msg_key", "value", F.col("msg_time").cast("date").alias("ingest_date"))
        want = df if want is None else want.unionByName(df)
    assert_same_rows(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("job", ["sensor", "sessions", "enrichment", "ingest", "summary", "windows"])
def test_many_batches_and_restart_equal_one_run(spark, small, job):
    names = {"sensor": ["sensor_messages"], "sessions": ["user_event_messages"],
             "enrichment": ["order_messages", "customer_messages"], "ingest": list(MESSAGE_TABLES),
             "summary": ["user_event_messages"], "windows": ["user_event_messages"]}[job]
    fn = {"sensor": ST.sensor_rolling_average, "sessions": ST.user_session_tracking,
          "enrichment": ST.order_enrichment, "ingest": ST.raw_message_ingest,
          "summary": ST.stream_session_summary, "windows": ST.stream_sliding_event_windows}[job]
    split = _split_by_seq(small, names, 3)
    staged = tempfile.mkdtemp(prefix="orderly-staged-")
    work = tempfile.mkdtemp(prefix="orderly-work-")
    def stage(i):
        # the file source takes files by modification time, so file i gets a later one
        for n in names:
            dst = os.path.join(staged, f"{n}-{i}.parquet")
            shutil.copy(os.path.join(split, f"{n}-{i}.parquet"), dst)
            os.utime(dst, (1_700_000_000 + 100 * i, 1_700_000_000 + 100 * i))

    # the first run sees two of three files per topic, one file per micro-batch
    stage(0)
    stage(1)
    fn(spark, staged, work=work, max_files_per_trigger=1)
    stage(2)
    resumed = fn(spark, staged, work=work, max_files_per_trigger=1)
    whole = fn(spark, small, work=tempfile.mkdtemp(prefix="orderly-work-"))
    assert_same_rows(spark_rows(resumed), spark_rows(whole))


def test_session_timeout_fires_when_event_time_passes(spark):
    base = 1_704_067_200_000  # 2024-01-01 UTC in ms
    from datetime import datetime

    def msg(seq, user, ts):
        # made-up user events for the test
        return (seq, 0, seq, datetime(2024, 1, 1), None,
                json.dumps({"userId": user, "eventType": "click", "timestamp": base + ts}))

    first = [msg(1, "u1", 0), msg(2, "u1", 1_800_000), msg(3, "u1", 3_600_001),
             msg(4, "u2", 1_000_000), msg(5, "u2", 0), msg(6, "u2", 2_000_000)]
    later = [msg(7, "u9", 36_000_000)]  # a spare key far ahead moves the watermark on
    d = tempfile.mkdtemp(prefix="orderly-timeout-")
    src = write_tables({"user_event_messages": (first, MESSAGES)})
    shutil.copy(os.path.join(src, "user_event_messages.parquet"), os.path.join(d, "user_event_messages-0.parquet"))
    os.utime(os.path.join(d, "user_event_messages-0.parquet"), (1_700_000_000, 1_700_000_000))
    src = write_tables({"user_event_messages": (later, MESSAGES)})
    shutil.copy(os.path.join(src, "user_event_messages.parquet"), os.path.join(d, "user_event_messages-1.parquet"))
    os.utime(os.path.join(d, "user_event_messages-1.parquet"), (1_700_000_100, 1_700_000_100))
    got = ST.user_session_timeout(spark, d, work=tempfile.mkdtemp(prefix="orderly-work-"), delay="10 minutes",
                                  max_files_per_trigger=1)
    rows = Counter((r.user_id, r.kind, r.seq, r.n_events) for r in got.collect())
    assert rows == Counter([("u1", "started", 1, None), ("u1", "ended", 3, 2), ("u1", "started", 3, None),
                            ("u1", "timeout", 3, 1), ("u2", "started", 4, None), ("u2", "ended", 6, 2),
                            ("u2", "started", 6, None), ("u2", "timeout", 6, 1), ("u9", "started", 7, None)])
    msgs = {r.message for r in got.collect()}
    assert "Session timeout for user u1 with 1 events" in msgs


def test_streams_can_be_passed_in(spark, small, tmp_path):
    table = stream_table(spark, small, "user_event_messages", ENVELOPE)
    kafka = table.select(  # the columns of a Kafka source with headers
        F.encode("msg_key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit("events").alias("topic"),
        F.col("part_no").alias("partition"), F.col("msg_offset").alias("offset"), F.col("msg_time").cast("timestamp").alias("timestamp"),
        F.array(F.struct(F.lit("seq").alias("key"), F.encode(F.col("seq").cast("string"), "UTF-8").alias("value"))).alias("headers"))
    got = ST.user_session_tracking(spark, {"user_event_messages": kafka_envelope(kafka)}, work=str(tmp_path / "a"))
    assert_same_rows(spark_rows(got), spark_rows(ST.user_session_tracking(spark, small, work=str(tmp_path / "b"))))


def test_changelog_reads_the_last_attempt_at_a_batch(spark, tmp_path):
    log = str(tmp_path / "log")
    for batch, attempt, rows in [(0, 5, [("a", 1)]), (1, 6, [("a", 7), ("b", 7)]), (1, 8, [("a", 3)])]:
        spark.createDataFrame(rows, "k string, n long").write.parquet(f"{log}/batch_id={batch}/attempt={attempt}")
    assert spark_rows(latest_per_key(spark, log, ["k"], "k string, n long")) == spark_rows(spark.createDataFrame([("a", 3)], "k string, n long"))
    assert latest_per_key(spark, str(tmp_path / "none"), ["k"], "k string, n long").collect() == []


def test_stored_tables_of_any_layout_lose_nothing_to_the_watermark(spark, tmp_path, monkeypatch):
    from datetime import datetime

    start = datetime(2024, 3, 1)
    # made-up user events, one an hour for 20 days, dealt over four files that each span the whole time
    rows = [(k, 0, k, start, None, json.dumps({"userId": f"u{k % 3}", "eventType": "click", "timestamp": 1_709_251_200_000 + k * 3_600_000})) for k in range(480)]
    for part in range(4):
        src = write_tables({"user_event_messages": (rows[part::4], MESSAGES)})
        shutil.copy(os.path.join(src, "user_event_messages.parquet"), tmp_path / f"user_event_messages-{part}.parquet")
    monkeypatch.setattr(io, "MICRO_BATCH", 1)
    total = lambda df, n: df.agg(F.sum(n)).first()[0]
    assert total(ST.stream_event_windows(spark, str(tmp_path), work=str(tmp_path / "a")), "n") == 480
    assert total(ST.stream_session_summary(spark, str(tmp_path), work=str(tmp_path / "b")), "n_events") == 480
    assert ST.user_session_timeout(spark, str(tmp_path), work=str(tmp_path / "c")).where("kind = 'started'").count() == 480
    assert total(ST.stream_event_windows(spark, str(tmp_path), work=str(tmp_path / "e"), batch_rows=100), "n") == 480
    with pytest.warns(UserWarning, match="later than the watermark"):
        ST.stream_event_windows(spark, str(tmp_path), work=str(tmp_path / "d"), max_files_per_trigger=1)


@pytest.mark.parametrize("job", [ST.sensor_rolling_average, ST.user_session_tracking, ST.order_enrichment, ST.stream_session_summary])
def test_results_do_not_depend_on_file_layout_or_batch_size(spark, small, tmp_path, job):
    tables = {ST.sensor_rolling_average: ["sensor_messages"], ST.order_enrichment: ["order_messages", "customer_messages"]}.get(job, ["user_event_messages"])
    whole = {t: spark.read.parquet(f"{small}/{t}.parquet") for t in tables}
    middle = whole[tables[0]].approxQuantile("seq", [0.6], 0)[0]
    for k, early in enumerate((F.col("seq") <= middle, F.col("seq") > middle)):
        for t, df in whole.items():  # each file spans its whole half, and the table grows between two runs
            df.where(early).repartition(3, "msg_offset").write.parquet(f"{tmp_path}/tables/{t}-{k}.parquet")
        got = job(spark, f"{tmp_path}/tables", work=f"{tmp_path}/work", batch_rows=1 + whole[tables[0]].count() // 4)
    assert_same_rows(spark_rows(got), spark_rows(job(spark, small, work=f"{tmp_path}/whole")))
