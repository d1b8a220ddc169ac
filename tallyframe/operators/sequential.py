"""Skew-safe ordered scans: values of the rows just before each row.

Per-group sequential questions (the reading before this one, the previous
20 values, the running maximum so far) are usually written as a window
``partitionBy(group).orderBy(...)``. That puts every row of a group into
one task, so a station that sends a third of all readings would run in a
single task. The helpers here avoid that:

1. ``repartitionByRange`` on (group, order) splits the data into ordered
   slices of similar size, so a hot group spans many slices;
2. each slice is scanned in order by an Arrow-batched ``mapInPandas``,
   carrying only the last ``n`` rows from batch to batch;
3. the first ``n`` rows of each slice, which may need rows from earlier
   slices, are rebuilt with a distributed equi-join from the first and last
   ``n`` rows of every slice, placed at their global positions.

The range-partitioned slices are checkpointed to the shared checkpoint
folder before they are read twice: range bounds come from sampling, and a
sample taken over shuffled input can differ between two evaluations, so
only a materialized copy guarantees that every pass sees the same slices.
It also cuts the lineage, so a lost executor does not recompute the input.
Rows that tie on every order column must carry equal values in
the scanned column, which holds for all callers (their keys are unique or
the scanned value is the order column itself).
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import checkpoint_root

PID = "_slice"
IDX = "_slice_row"


def ordered_slices(df: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """Range-partition and sort by ``keys``, then checkpoint the slices."""
    checkpoint_root(df.sparkSession)
    return (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
            .checkpoint(eager=True))


def _prev_names(value_col: str, n: int) -> list[str]:
    return [f"{value_col}_prev_{k}" for k in range(1, n + 1)]


def _shift_block(frame: pd.DataFrame, group_col: str, value_cols: list[str], n: int,
                 skip: int) -> pd.DataFrame:
    """prev_k columns and the count of preceding rows, for rows after ``skip``."""
    groups = frame[group_col]
    out = {}
    for col in value_cols:
        values = frame[col]
        if pd.api.types.is_integer_dtype(values.dtype):
            values = values.astype("Int64")
        for k in range(1, n + 1):
            out[f"{col}_prev_{k}"] = values.groupby(groups, sort=False).shift(k)
    position = groups.groupby(groups, sort=False).cumcount()
    out["_available"] = np.minimum(position.to_numpy(), n)
    res = pd.DataFrame(out, index=frame.index)
    return res.iloc[skip:]


def preceding_values(df: DataFrame, group_col: str, order_cols: list[str],
                     value_col: str | list[str], n: int,
                     partitions: int | None = None) -> DataFrame:
    """Add ``<value>_prev_1..n`` (1 = immediately before) for each value column.

    ``value_col`` names one column or a list of them. ``_available`` is how
    many of the ``n`` preceding rows of the same group exist; missing ones
    are null. Rows are ordered by ``order_cols`` within ``group_col``.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value_cols = [value_col] if isinstance(value_col, str) else list(value_col)
    keys = [group_col, *order_cols]
    ranged = ordered_slices(df, keys, parts)
    types = {c: ranged.schema[c].dataType for c in value_cols}
    prev_cols = [(c, p) for c in value_cols for p in _prev_names(c, n)]
    out_schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField(PID, T.IntegerType()), T.StructField(IDX, T.LongType())]
        + [T.StructField(p, types[c]) for c, p in prev_cols]
        + [T.StructField("_available", T.IntegerType())])
    columns = ranged.columns

    def local_scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carry = None
        seen = 0
        for batch in batches:
            if batch.empty:
                continue
            block = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            skip = 0 if carry is None else len(carry)
            block = block.reset_index(drop=True)
            shifted = _shift_block(block, group_col, value_cols, n, skip).reset_index(drop=True)
            part = block.iloc[skip:].reset_index(drop=True)
            part[PID] = pid
            part[IDX] = np.arange(seen, seen + len(part), dtype=np.int64)
            for _, p in prev_cols:
                part[p] = shifted[p]
            part["_available"] = shifted["_available"].astype(np.int32)
            seen += len(part)
            carry = block.iloc[-n:][columns]
            yield part[out_schema.names]

    local = ranged.mapInPandas(local_scan, out_schema)

    # Rows from position n on have all their n predecessors inside their own
    # slice, so the local scan is final for them. The first n rows of each
    # slice ("heads") are rebuilt JVM-side from the checkpointed slices:
    # every predecessor of a head lies among the first or last n rows of some
    # slice ("edges"), at a known global position. Each edge is copied to the
    # n positions it precedes and equi-joined to the heads there, so the
    # repair is an ordinary distributed join and aggregate, with no group or
    # broadcast that grows with the number of partitions.
    indexed = ranged.select(
        "*", F.spark_partition_id().alias(PID),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias(IDX))
    counts = indexed.groupBy(PID).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(PID, "_rows", F.coalesce(F.sum("_rows").over(
        Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    # One row per partition, broadcast so the slices themselves are never shuffled.
    placed = indexed.join(F.broadcast(offsets), PID).withColumn("_pos", F.col("_offset") + F.col(IDX))
    heads = placed.where(F.col(IDX) < n)
    edges = placed.where((F.col(IDX) < n) | (F.col(IDX) >= F.col("_rows") - n))
    copies = edges.select(F.col(group_col).alias("_g"), *[F.col(c).alias("_v_" + c) for c in value_cols],
                          F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k"),
                          F.col("_pos").alias("_from"))
    targets = copies.withColumn("_target", F.col("_from") + F.col("_k"))
    matched = (heads.select(PID, IDX, F.col(group_col).alias("_hg"), F.col("_pos").alias("_hp"))
               .join(targets, F.col("_hp") == F.col("_target"))
               .where(F.col("_hg").eqNullSafe(F.col("_g"))))
    prev_aggs = [F.max(F.when(F.col("_k") == k, F.col("_v_" + c))).alias(p)
                 for c in value_cols for k, p in enumerate(_prev_names(c, n), start=1)]
    repaired = matched.groupBy(PID, IDX).agg(*prev_aggs, F.count(F.lit(1)).alias("_available"))
    fixed_heads = (heads.join(repaired, [PID, IDX], "left")
                   .select(*[F.col(c) for c in ranged.columns],
                           *[F.col(p) for _, p in prev_cols],
                           F.coalesce(F.col("_available"), F.lit(0)).cast("int").alias("_available")))
    body = local.where(F.col(IDX) >= n).select(
        *[F.col(c) for c in ranged.columns], *[F.col(p) for _, p in prev_cols], "_available")
    return body.unionByName(fixed_heads)


def running_max_before(df: DataFrame, order_col: str, value_col: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``<value_col>_max_before``: the maximum over all rows earlier in ``order_col``.

    ``value_col`` must be an integer column; the result is null for the
    first row. The data is range-partitioned on ``order_col``; each slice
    computes its own exclusive running maximum, and the maximum of all
    earlier slices comes from a per-slice summary (one row per partition)
    combined by a window over that small table and broadcast back.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = ordered_slices(df, [order_col], parts)
    value_type = ranged.schema[value_col].dataType
    out_col = f"{value_col}_max_before"
    out_schema = T.StructType(list(ranged.schema.fields)
                              + [T.StructField(PID, T.IntegerType()),
                                 T.StructField(out_col, value_type)])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        best = None
        for batch in batches:
            if batch.empty:
                continue
            arr = batch[value_col].to_numpy(dtype=np.int64)
            running = np.maximum.accumulate(arr)
            prev = pd.array([None] * len(arr), dtype="Int64")
            if len(arr) > 1:
                prev[1:] = running[:-1]
            if best is not None:
                prev = pd.array(np.maximum(prev.fillna(best).to_numpy(dtype=np.int64), best),
                                dtype="Int64")
            out = batch.copy()
            out[PID] = pid
            out[out_col] = prev
            top = int(running[-1])
            best = top if best is None else max(best, top)
            yield out[out_schema.names]

    local = ranged.mapInPandas(scan, out_schema)
    summary = (ranged.select(F.spark_partition_id().alias(PID), F.col(value_col))
               .groupBy(PID).agg(F.max(value_col).alias("_slice_max")))
    earlier = summary.select(
        PID, F.max("_slice_max").over(
            Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_max"))
    # One row per partition: a size bound that does not grow with the data.
    joined = local.join(F.broadcast(earlier), PID, "left")
    combined = F.when(F.col("_earlier_max").isNull(), F.col(out_col)).when(
        F.col(out_col).isNull(), F.col("_earlier_max")).otherwise(
        F.greatest(F.col(out_col), F.col("_earlier_max")))
    return joined.withColumn(out_col, combined.cast(value_type)).drop(PID, "_earlier_max")


def running_sum(df: DataFrame, order_cols: list[str], value_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``<value_col>_running_sum``: the inclusive prefix sum in ``order_cols`` order.

    ``value_col`` must be an integer column and ``order_cols`` should be
    unique per row. Each range slice sums locally; the offset of a slice is
    the total of all earlier slices, from one row per partition, broadcast.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = ordered_slices(df, list(order_cols), parts)
    out_col = f"{value_col}_running_sum"
    out_schema = T.StructType(list(ranged.schema.fields)
                              + [T.StructField(PID, T.IntegerType()),
                                 T.StructField(out_col, T.LongType())])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carried = 0
        for batch in batches:
            if batch.empty:
                continue
            sums = batch[value_col].fillna(0).to_numpy(dtype=np.int64).cumsum() + carried
            out = batch.copy()
            out[PID] = pid
            out[out_col] = sums
            carried = int(sums[-1])
            yield out[out_schema.names]

    local = ranged.mapInPandas(scan, out_schema)
    totals = (ranged.select(F.spark_partition_id().alias(PID), F.col(value_col))
              .groupBy(PID).agg(F.sum(value_col).alias("_slice_total")))
    offsets = totals.select(PID, F.coalesce(F.sum("_slice_total").over(
        Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .cast("bigint").alias("_offset"))
    # One row per partition: a size bound that does not grow with the data.
    joined = local.join(F.broadcast(offsets), PID, "left")
    return joined.withColumn(out_col, F.col(out_col) + F.coalesce(F.col("_offset"), F.lit(0))) \
        .drop(PID, "_offset")
