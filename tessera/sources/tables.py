"""Named parquet tables under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Read table ``name`` as a file stream with its stored schema declared up front.

    The base folder is watched for files named ``<name>.parquet`` (or parts
    inside such a folder), so new files dropped there arrive as new micro-batches of about
    ``max_bytes_per_trigger`` each. The folder may lie in any store that Spark reads.
    """
    schema = read_table(spark, base, name).schema
    path = table_path(base, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
