"""Tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import scratch_path

PARSE_PARTITIONS = "spark.tallyframe.parse.partitions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over ``PARSE_PARTITIONS`` tasks before CPU-heavy text parsing.

    For tables stored with few row groups, which few tasks would scan and parse.
    Without the setting, rows are parsed where they are read.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def written(df: DataFrame, target: str | None, purpose: str) -> DataFrame:
    """Write ``df`` as a table to ``target``, or a new checkpoint subfolder, and read it back."""
    target = target or scratch_path(df.sparkSession, purpose)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)
