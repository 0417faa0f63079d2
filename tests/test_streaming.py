"""Streaming jobs: a drained run equals the batch result, and a restart reads only new files."""

import shutil
from datetime import datetime, timedelta, timezone
from candlelake.operators.landing import flatten_landed
from candlelake.schemas import FEED_SCHEMA

DRAIN = {"availableNow": True}


def test_results_do_not_depend_on_case_sensitivity(spark, data_root):
    from candlelake import reports

    tables = f"{data_root}/sf0.001"
    base = sorted(map(tuple, reports.bronze_flatten(spark, tables).collect()), key=repr)
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        other = sorted(map(tuple, reports.bronze_flatten(spark, tables).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert base == other


def _feed_in_parts(spark, folder):
    """A feed table stored as a folder of several files. Its messages are made up for the test."""
    start = datetime(2026, 3, 2, 9, tzinfo=timezone.utc)
    rows = [("c1", start + timedelta(minutes=i), "ausdk@kline_1m", '{"e":"kline","s":"AUSDK"}' if i else "{cut") for i in (0, 1, 2, 5, 6)]
    feed = spark.createDataFrame(rows, "conn_id string, recv_time timestamp, stream string, message string").select(*FEED_SCHEMA.names)
    feed.repartition(3).write.parquet(f"{folder}/feed_messages.parquet")
