"""Physical plan checks: pruning reaches the scans and no Python runs on the hot path."""

import contextlib
import io

from candlelake import loads, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_range_scan_pushes_partition_predicates(spark, data_root):
    plan = plan_of(loads.raw_hour_range_scan(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan


def test_flatten_has_no_python_and_parses_once(spark, data_root):
    plan = plan_of(reports.bronze_hourly_summary(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    parsing = [line for line in plan.splitlines() if "parseJson" in line]
    assert parsing and all("Project" in line for line in parsing)


def test_silver_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(reports.silver_gap_report(spark, f"{data_root}/sf0.001"))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "open_price" not in schema and "kline_start_time_ms" in schema


def test_volatility_reads_only_closing_prices(spark, data_root):
    plan = plan_of(reports.rolling_volatility(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if "ReadSchema: " in line]
    assert schemas and all("close_price" in s and "open_price" not in s and "volume" not in s for s in schemas)


def test_per_key_reductions_combine_before_the_shuffle(spark, data_root):
    plan = plan_of(reports.final_candles(spark, f"{data_root}/sf0.001"))
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "partial_max" in plan[exchange_at:]


def test_hot_key_is_reduced_correctly(spark):
    from candlelake.operators.silver import final_candles
    from candlelake.schemas import BRONZE_SCHEMA

    # Made-up bronze rows: one candle key received 3,000 times across many partitions.
    base = {f.name: None for f in BRONZE_SCHEMA.fields}
    base.update(symbol="HOT", interval="1m", kline_start_time_ms=0, is_closed=False)
    rows = [tuple({**base, "event_time_ms": i % 1000, "last_trade_id": i}.values()) for i in range(3000)]
    df = spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(16)
    [best] = final_candles(df).collect()
    assert best.event_time_ms == 999 and best.last_trade_id == 2999
