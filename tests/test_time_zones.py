"""Results are the same instants and strings under any session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake import loads, reports

JOBS = [
    reports.bronze_flatten, reports.landing_keys, reports.ingestion_time_parse, reports.utc_hour_buckets,
    reports.raw_partition_coverage, reports.scheduled_run_plan, reports.feed_silences, loads.gold_rollup,
]


def instants(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_session_zone_does_not_change_results(spark, data_root, job):
    tables = f"{data_root}/sf0.001"
    utc = instants(job(spark, tables))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = instants(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
