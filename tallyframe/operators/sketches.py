"""Approximate statistics in one pass and bounded memory.

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* heavy hitters use a sum per name, combined before the shuffle, which spills
  to disk instead of leaving out names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.births import births_by_name, births_col, filter_gender


def approx_distinct_names(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    return records.agg(F.approx_count_distinct("name", rsd).cast("double").alias("num_names_estimate"))


def approx_distinct_names_by_year(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    return records.groupBy("year", "gender").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("names_estimate"))


def approx_name_total_quantiles(records: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    totals = births_by_name(records)
    per = totals.agg(F.percentile_approx("births", list(qs), accuracy).alias("_qv"))
    return (per.where(F.col("_qv").isNotNull())
            .select(F.posexplode("_qv").alias("_i", "births_total"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
                    F.col("births_total").cast("bigint").alias("births_total")))


def approx_top_names(records: DataFrame, gender: str = "F", k: int = 10) -> DataFrame:
    """Heavy hitters of one gender, ranked by their total births.

    A sum per name, combined before and after the shuffle, spills to disk when
    it outgrows memory, so memory is bounded without leaving out any name. The
    totals are exact; ties are ranked by name.
    """
    totals = filter_gender(records, gender).groupBy("name").agg(F.sum(births_col()).alias("births"))
    order = [F.desc("births"), F.asc("name")]
    return totals.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "name",
        F.col("births").cast("double").alias("births_estimate"))
