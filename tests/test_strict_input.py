"""Payloads and bodies that only look right, and streams that must not depend on how their files arrive."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from orderly.plans import streams
from orderly.sources import messages as M
from orderly.streaming.io import stream_table

EVENT = '{"userId":"u","eventType":"view","timestamp":10}'
ENVELOPE = ("seq long, part_no int, msg_offset long, msg_time timestamp_ntz, msg_key string, value string")


def messages(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "seq long, value string")


def test_only_one_json_object_with_the_right_types_is_valid(spark):
    # Deliberately malformed payloads, made up for the test.
    good = [EVENT, f" \n{EVENT}\t\n", EVENT.replace("}", ',"more":{"userId":1}}'), EVENT.replace("}", ',"lines":[{"n":1} ]}')]
    bad = [EVENT + "}", EVENT + EVENT, f"{EVENT},{EVENT}", f"[{EVENT}]", EVENT.replace('"', "'"), EVENT.replace('"u"', "7"),
           EVENT.replace('"u"', "{}"), EVENT + '],"b":[1', EVENT + " ]", EVENT + "]}", f"{EVENT}],[{EVENT}", EVENT.replace("10", '"10"'), EVENT.replace("10", "1.5"), EVENT[:-1], None, ""]
    got = M.decode_user_events(messages(spark, good + bad))
    assert sorted(r["seq"] for r in got.valid.collect()) == list(range(len(good)))
    assert sorted(r["seq"] for r in got.invalid.collect()) == list(range(len(good), len(good + bad)))


def test_customer_name_of_another_type_is_null(spark):
    rows = messages(spark, ['{"customerId":"c","name":7,"email":["x"],"timestamp":1}', '{"customerId":"c","name":" N ","timestamp":2}'])
    assert [(r["name"], r["email"]) for r in M.decode_customer_updates(rows).valid.orderBy("seq").collect()] == [(None, None), (" N ", None)]


def test_sensor_timestamp_is_digits_only(spark):
    assert M.decode_sensor_readings(messages(spark, ["s,1,10\n", "s,1\n,10", "s,1,10\r"])).valid.count() == 0


def test_orders_get_the_record_before_them_in_any_number_of_batches(spark, tmp_path):
    orders = [(s, '{"orderId":"o%d","customerId":"c","amount":1,"timestamp":1}' % s) for s in (1, 3, 5, 7, 9)]
    customers = [(s, '{"customerId":"c","name":"n%d","email":null,"timestamp":1}' % s) for s in (2, 6, 8)]
    for name, rows, files in (("order_messages", orders, 5), ("customer_messages", customers, 1)):
        table = spark.createDataFrame([(s, 0, s, datetime(2024, 1, 1), None, v) for s, v in rows], ENVELOPE)
        table.repartitionByRange(files, "seq").write.parquet(f"{tmp_path}/tables/{name}.parquet")
    one, many = (sorted(map(tuple, streams.order_enrichment(spark, f"{tmp_path}/tables", f"{tmp_path}/{n}", max_files_per_trigger=n).collect()), key=str)
                 for n in (None, 1))
    assert one == many and len(one) == 8
    assert {r[0]: r[5] for r in one if r[1] == "enriched"} == {3: "n2", 5: "n2", 7: "n6", 9: "n8"}


def test_stream_of_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        stream_table(spark, str(tmp_path), "log_lines")
