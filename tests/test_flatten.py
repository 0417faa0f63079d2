"""Edge cases of the landed-line flatten: strict JSON, case-colliding keys, lenient casts, time."""

from datetime import datetime
from decimal import Decimal

import pytest

from candlelake.functions.jsonparse import read_lines
from candlelake.operators.flatten import flatten_lines
from candlelake.operators.landing import envelope_fields, ingestion_times, payload_cast_summary, payload_fields

# Made-up landed lines for the tests; keys that differ only by case carry different values.
BASE_KLINE = '"t":1704132000000,"T":1704132059999,"s":"BTCUSDT","i":"1m","f":100,"L":104,"o":"42000.10","h":"42010.00","l":"41990.50","c":"42005.25","v":"1.5","q":"63003.75","V":"0.5","Q":"21001.25","n":5,"x":true'


def line(kline=BASE_KLINE, payload_extra='"e":"kline","E":1704132060000,"s":"BTCUSDT",', ts="2024-01-01T18:01:00.050000+00:00"):
    return '{"ingestion_time":"' + ts + '","source_system":"binance","stream":"btcusdt@kline_1m","payload":{' + payload_extra + '"k":{' + kline + "}}}"


def flat(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return flatten_lines(df).collect()


def test_case_colliding_keys_and_types(spark):
    [row] = flat(spark, [line()])
    assert row.line_status == "ok"
    assert row.event_type == "kline" and row.event_time_ms == 1704132060000
    assert row.kline_start_time_ms == 1704132000000 and row.kline_close_time_ms == 1704132059999
    assert row.low_price == Decimal("41990.50000000") and row.last_trade_id == 104
    assert row.base_volume == Decimal("1.5") and row.taker_buy_base_volume == Decimal("0.5")
    assert row.quote_volume == Decimal("63003.75") and row.taker_buy_quote_volume == Decimal("21001.25")
    assert row.date == "2024-01-01" and row.hour == "18"
    assert row.kline_close_time == datetime(2024, 1, 1, 18, 0, 59)
    assert row.ingestion_time == datetime(2024, 1, 1, 18, 1, 0, 50000)
    assert row.symbol == "BTCUSDT" and row.is_closed is True


@pytest.mark.parametrize(
    "field,text,expected",
    [
        ("o", '"1.000000005"', Decimal("1.00000001")),
        ("o", '"x"', None),
        ("o", '"n/a"', None),
        ("o", '"1000000000000"', None),
        ("o", "42000.5", Decimal("42000.5")),
        ("n", '"7"', 7),
        ("n", '"1.5"', None),
        ("x", '"false"', False),
        ("x", '"yes"', None),
    ],
)
def test_lenient_casts(spark, field, text, expected):
    kline = BASE_KLINE.replace({"o": '"o":"42000.10"', "n": '"n":5', "x": '"x":true'}[field], f'"{field}":{text}')
    [row] = flat(spark, [line(kline)])
    column = {"o": "open_price", "n": "trade_count", "x": "is_closed"}[field]
    assert row[column] == expected


@pytest.mark.parametrize(
    "value,status",
    [
        (line()[:-5], "invalid_json"),
        (line() + " trailing", "invalid_json"),
        (line() + "]", "invalid_json"),
        (line() + ',{"a":1}', "invalid_json"),
        (line().replace('"stream":', '"source_system":"again","stream":'), "invalid_json"),
        ("[1,2]", "invalid_json"),
        ("", "invalid_json"),
        ('{"ingestion_time":"2024-01-01T18:01:00+00:00"}', "no_payload"),
        ('{"payload":"text"}', "no_payload"),
        ('{"payload":{"result":null,"id":1}}', "no_kline"),
        ("  " + line() + "  ", "ok"),
    ],
)
def test_line_classes(spark, value, status):
    [row] = flat(spark, [value])
    assert row.line_status == status


def test_missing_and_unknown_fields(spark):
    no_symbol = line(payload_extra='"e":"kline","E":1704132060000,"zz":{"deep":[1,2]},')
    [row] = flat(spark, [no_symbol])
    assert row.line_status == "ok" and row.symbol is None and row.kline_start_time_ms == 1704132000000


def test_receive_time_offsets(spark):
    rows = flat(spark, [line(ts="2024-01-01T21:01:00+03:00"), line(ts="2024-01-01T18:01:00+00:00"), line(ts="yesterday")])
    assert rows[0].ingestion_time == datetime(2024, 1, 1, 18, 1, 0)
    assert rows[1].ingestion_time == datetime(2024, 1, 1, 18, 1, 0)
    assert rows[2].ingestion_time is None


def test_partition_strings_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        [row] = flat(spark, [line()])
        assert row.date == "2024-01-01" and row.hour == "18"
        df = spark.createDataFrame([("f", line(ts="2024-01-01T21:01:00.000001+03:00"))], "file_name string, value string")
        [parsed] = ingestion_times(df).collect()
        assert parsed.iso_utc == "2024-01-01T18:01:00.000001+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_envelope_fields_are_strict_strings(spark):
    df = spark.createDataFrame(
        [("S", "2024-01-01", "07", "f", '{"ingestion_time":5,"stream":"a","payload":{}}'), ("S", "2024-01-01", "07", "f", "{bad")],
        "symbol string, date string, hour string, file_name string, value string",
    )
    rows = envelope_fields(df).collect()
    assert rows[0].ingestion_time_text is None and rows[0].stream == "a" and rows[0].has_payload is True
    assert rows[1].stream is None and rows[1].has_payload is False and rows[1].hour == "07"


def test_payload_cast_summary_counts(spark):
    values = [line(), line(BASE_KLINE.replace('"o":"42000.10"', '"o":"n/a"').replace('"n":5', '"n":null'))]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    out = {r.field: (r.present, r.failed) for r in payload_cast_summary(df).collect()}
    assert len(out) == 15
    assert out["o"] == (2, 1) and out["n"] == (1, 0) and out["E"] == (2, 0)



# A made-up candle update with its keys in the venue's order.
AS_SENT = line('"t":1704132000000,"T":1704132059999,"s":"BTCUSDT","i":"1m","f":100,"L":104,"o":"42000.10","c":"42005.25","h":"42010.00","l":"41990.50","v":"1.5","n":5,"x":true,"q":"63003.75","V":"0.5","Q":"21001.25","B":"0"')


def test_updates_as_sent_need_no_variant(spark):
    irregular = [
        AS_SENT.replace('"n":5', '"n":5,"n":5'), AS_SENT + "}", AS_SENT[:-1], AS_SENT.replace('"n":5', '"n":"5"'),
        AS_SENT.replace('"42000.10"', "12345678901.123456785"), AS_SENT.replace('"x":true', '"x":null'), AS_SENT.replace('"B":"0"', '"B":"0","new":1'),
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([AS_SENT, *irregular])], "id int, value string")
    read = sorted(read_lines(df, "value", df.id).selectExpr("id", "_line is not null", "_v is not null").collect())
    assert [tuple(r) for r in read] == [(0, True, False), (1, False, False), (2, False, False), (3, False, False), *[(i, False, True) for i in range(4, 8)]]
    sent, other_order = flat(spark, [AS_SENT, line()])
    assert sent == other_order
    assert flat(spark, [irregular[4]])[0].open_price == Decimal("12345678901.12345679")


def test_payload_fields_count_updates_as_sent_with_all_others(spark):
    values = [AS_SENT, AS_SENT.replace('"e":"kline",', ""), AS_SENT.replace('"n":5', '"n":"5"'), line(payload_extra='"zz":{"deep":[1,2]},'), AS_SENT + "}"]
    found = {(r.path, r.type): r["rows"] for r in payload_fields(spark.createDataFrame([(v,) for v in values], "value string")).collect()}
    assert found["/k", "object"] == 4 and found["/k/n", "number"] == 3 and found["/k/n", "string"] == 1
    assert found["/e", "string"] == 2 and found["/E", "number"] == 3 and found["/k/B", "string"] == 3 and found["/k/x", "boolean"] == 4
    assert found["/zz", "object"] == 1 and found["/zz/deep", "array"] == 1 and len(found) == 24
