"""Range loads, reruns and the hour-boundary regression; request planning; table maintenance."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from candlelake import loads
from candlelake.plans.maintenance import build_silver, compact, upsert_silver
from candlelake.plans.requests import overlaps, run_plan
from candlelake.schemas import BRONZE_COLUMNS, RUN_REQUESTS_SCHEMA
from candlelake.sources.lake import read_bronze, read_landed_lines, write_landed_lines, write_partitioned

T18 = int(datetime(2024, 1, 1, 18, tzinfo=timezone.utc).timestamp() * 1000)


def landed(start_ms, land_hour, trade_id):
    """A made-up landed line for a closed one-minute candle starting at ``start_ms``."""
    value = (
        '{"ingestion_time":"2024-01-01T18:00:00+00:00","source_system":"binance","stream":"btcusdt@kline_1m",'
        '"payload":{"e":"kline","E":' + str(start_ms + 60000) + ',"s":"BTCUSDT","k":{"t":' + str(start_ms) + ',"T":' + str(start_ms + 59999)
        + ',"i":"1m","f":' + str(trade_id) + ',"L":' + str(trade_id) + ',"o":"1","h":"1","l":"1","c":"1","v":"1","q":"1","V":"0","Q":"0","n":1,"x":true}}}'
    )
    return (value, f"part-{trade_id}.jsonl", "BTCUSDT", "2024-01-01", f"{land_hour:02d}")


@pytest.fixture()
def raw(spark):
    rows = [
        landed(T18 + 10 * 60000, 18, 1),  # a: candle 18:10, landed in hour 18
        landed(T18 + 58 * 60000, 19, 2),  # b: candle 18:58, landed in hour 19
        landed(T18 + 70 * 60000, 19, 3),  # c: candle 19:10, landed in hour 19
        ("{truncated", "part-9.jsonl", "UNKNOWN", "2024-01-01", "19"),
    ]
    return spark.createDataFrame(rows, "value string, file_name string, symbol string, date string, hour string")


def hours_of(spark, root):
    rows = read_bronze(spark, root).select("hour", "first_trade_id").collect()
    out = {}
    for r in rows:
        out.setdefault(r.hour, set()).add(r.first_trade_id)
    return out


def test_previous_hour_load_takes_the_hour_before_the_firing(spark, raw, tmp_path, monkeypatch):
    from candlelake import loads

    monkeypatch.setattr(loads, "read_raw_lines", lambda spark, tables_dir: raw)
    root = str(tmp_path / "bronze")
    fired = datetime(2024, 1, 1, 19, 7, tzinfo=timezone.utc)
    rows = loads.previous_hour_load(spark, "unused", root, fired)
    assert sorted(r.first_trade_id for r in rows.collect()) == [1, 2]


def test_request_plan_statuses(spark):
    rows = [
        (1, "r", "A", "manual", None, "2026-03-02", "7", "2026-03-02", "09"),
        (2, "r", "A", "manual", None, "2026-03-02", None, "2026-03-02", "09"),
        (3, "r", "A", "manual", None, "2026-3-2", "7", "2026-03-02", "09"),
        (4, "r", "A", "manual", None, "2026-03-02", "24", "2026-03-03", "01"),
        (5, "r", "A", "manual", None, "2026-03-02", "09", "2026-03-02", "09"),
        (6, "r", None, "manual", None, "2026-03-02", "23", "2026-03-03", "01"),
        (7, "r", "A", "manual", None, "2026-02-30", "1", "2026-03-03", "01"),
        (8, "r", "B", "manual", None, " ", "1", "2026-03-03", "01"),
    ]
    df = spark.createDataFrame(rows, RUN_REQUESTS_SCHEMA)
    got = {r.run_id: (r.status, r.hour_count) for r in run_plan(df).collect()}
    assert got == {
        1: ("ok", 2), 2: ("missing_parameter", None), 3: ("invalid_value", None), 4: ("invalid_value", None),
        5: ("empty_range", None), 6: ("ok", 2), 7: ("invalid_value", None), 8: ("missing_parameter", None),
    }
    pairs = {(r.run_id_a, r.run_id_b): r.overlap_hours for r in overlaps(df).collect()}
    assert pairs == {}
    more = df.union(spark.createDataFrame([(9, "r", None, "manual", None, "2026-03-02", "08", "2026-03-03", "00")], RUN_REQUESTS_SCHEMA))
    pairs = {(r.run_id_a, r.run_id_b): r.overlap_hours for r in overlaps(more).collect()}
    assert pairs == {(1, 9): 1, (6, 9): 1}


def test_landed_jsonl_append_and_read_back(spark, tmp_path):
    # Made-up lines, one with non-ASCII text and one long line.
    rows = [("é ü " + "x" * 25000, "f", "S", "2024-01-01", "07"), ("{}", "f", "S", "2024-01-01", "07")]
    df = spark.createDataFrame(rows, "value string, file_name string, symbol string, date string, hour string")
    root = str(tmp_path / "landing")
    write_landed_lines(df, root)
    first_files = {r.file_name for r in read_landed_lines(spark, root).select("file_name").distinct().collect()}
    write_landed_lines(df, root)
    back = read_landed_lines(spark, root)
    files = {r.file_name for r in back.select("file_name").distinct().collect()}
    assert back.count() == 4 and first_files < files and len(files) == 2 * len(first_files)
    assert {r.hour for r in back.collect()} == {"07"}
    assert sorted(len(r.value) for r in back.collect()) == [2, 2, 25004, 25004]
    write_landed_lines(df.limit(0), str(tmp_path / "empty"))
    assert not list((tmp_path / "empty").rglob("*.txt"))


def test_upsert_and_compaction_are_idempotent(spark, data_root, tmp_path):
    from candlelake.operators.flatten import bronze_rows
    from candlelake.operators.landing import flatten_landed
    from candlelake.sources.tables import read_raw_lines, read_table

    tables = f"{data_root}/sf0.001"
    root = str(tmp_path / "silver")
    build_silver(read_table(spark, tables, "bronze_klines"), root)
    batch = bronze_rows(flatten_landed(read_raw_lines(spark, tables))).select(*BRONZE_COLUMNS)
    upsert_silver(spark, root, batch)
    first = sorted(map(tuple, read_bronze(spark, root).collect()), key=repr)
    changed = upsert_silver(spark, root, batch)
    assert changed.count() == 0
    assert sorted(map(tuple, read_bronze(spark, root).collect()), key=repr) == first
    compacted = compact(spark, root)
    assert sorted(map(tuple, read_bronze(spark, compacted).collect()), key=repr) == first
    again = compact(spark, compacted)
    assert sorted(map(tuple, read_bronze(spark, again).collect()), key=repr) == first


def test_dynamic_overwrite_keeps_other_partitions(spark, data_root, tmp_path):
    from candlelake.sources.tables import read_table

    tables = f"{data_root}/sf0.001"
    bronze = read_table(spark, tables, "bronze_klines")
    root = str(tmp_path / "t")
    write_partitioned(bronze, root, mode="overwrite")
    batch = bronze.where(F.col("hour") == "01")
    write_partitioned(batch.limit(1), root, mode="dynamic")
    back = read_bronze(spark, root)
    assert back.where(F.col("hour") != "01").count() == bronze.where(F.col("hour") != "01").count()


def test_coverage_reports_missing_hours_and_all_missing_requests(spark):
    from candlelake.plans.requests import coverage

    requests = spark.createDataFrame(
        [
            (1, "r", "BTCUSDT", "manual", None, "2024-01-01", "18", "2024-01-01", "21"),
            (2, "r", None, "manual", None, "2024-01-02", "00", "2024-01-02", "02"),
            (3, "r", "ETHUSDT", "manual", None, "2024-01-01", "18", "2024-01-01", "19"),
        ],
        RUN_REQUESTS_SCHEMA,
    )
    # Made-up landed partitions: BTCUSDT in hours 18 and 20 only.
    raw = spark.createDataFrame(
        [("{}", "f", "BTCUSDT", "2024-01-01", "18"), ("{}", "f", "BTCUSDT", "2024-01-01", "20"), ("{}", "f", "UNKNOWN", "2024-01-01", "19")],
        "value string, file_name string, symbol string, date string, hour string",
    )
    got = {(r.run_id, r.hour_start.hour): (r.found, r.all_missing) for r in coverage(requests, raw).collect()}
    assert got == {
        (1, 18): (True, False), (1, 19): (False, False), (1, 20): (True, False),
        (2, 0): (False, True), (2, 1): (False, True),
        (3, 18): (False, True),
    }


@pytest.mark.parametrize(("job", "files_a_day"), [(loads.silver_upsert, 1), (loads.gold_refresh, 3), (loads.landed_gold_bars, 3)])
def test_tables_of_a_job_have_few_files_a_day(spark, data_root, job, files_a_day):
    """Silver and gold that a job keeps for itself are stored by day, not by symbol and hour."""
    stored = job(spark, f"{data_root}/sf0.001")
    days = stored.select("date" if "date" in stored.columns else F.to_date("bucket_start")).distinct().count()
    assert 0 < len(stored.inputFiles()) <= files_a_day * days
