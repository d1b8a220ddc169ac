"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
import string

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"  # a run of anything but ASCII white space


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def splittable(df: DataFrame) -> DataFrame:
    """Shuffle an aggregate before it is joined on its keys.

    Adaptive execution splits a hot key only where a shuffle feeds each side of
    the join directly. An aggregate on the same keys would be joined as it is,
    with all rows of a hot key in one task. Meant for narrow aggregates.
    """
    return df.hint("rebalance")


def number_rows(df: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """Add a unique integer per row and return it with the column's name.

    Integer ids that are unique and never null are the row numbers. Any other
    table is numbered and written to the checkpoint folder first, because
    numbers given on the fly could change when a lost task runs again.
    """
    row = free_name(df, "row_number")
    if df.schema[id_col].dataType.typeName() in ("byte", "short", "integer", "long"):
        rows, ids = df.agg(F.count(F.lit(1)), F.count_distinct(id_col)).first()
        if rows == ids:
            return df.withColumn(row, F.col(id_col).cast("long")), row
    return saved(df.withColumn(row, F.monotonically_increasing_id())), row


