"""Read the lake's input tables with their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from candlelake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``, read with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines (value, file_name, symbol, date, hour)."""
    return read_table(spark, tables_dir, "raw_kline_lines")
