"""Birth-name jobs over a folder of stored tables.

Each job takes ``(spark, data_dir)`` plus its parameters and reads the
``name_lines`` table (``line_no``, ``line``) found there. Records are parsed
on the fly; only the ``line`` column (and ``line_no`` where a job reports
it) is read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import births as B
from tallyframe.operators import learning as L
from tallyframe.operators import sketches as K
from tallyframe.operators.ingest import parse_name_records
from tallyframe.sources.tables import read_table, spread_for_parsing, written

NAME_LINES = "name_lines"


def name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_parsing(read_table(spark, data_dir, NAME_LINES))


def name_records(spark: SparkSession, data_dir: str, mode: str = "lenient") -> DataFrame:
    """Valid records with their ``line_no``; malformed lines and headers dropped."""
    return parse_name_records(name_lines(spark, data_dir), keep=["line_no"], mode=mode)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_name_records(name_lines(spark, data_dir))


def ingest_name_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_records(spark, data_dir)


def ingest_strict_name_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`ingest_name_records`, but any malformed line fails the job."""
    return name_records(spark, data_dir, mode="strict")


def rejected_name_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Quarantine the lines the ingest drops (headers included), with their ``line_no``.

    They are written to the new folder ``target``, by default one in the
    checkpoint folder, and read back from it.
    """
    return written(name_records(spark, data_dir, mode="rejected"), target, "rejected-name-lines")


def state_name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.state_name_similarity(_records(spark, data_dir))


def births_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.births_by_name(_records(spark, data_dir))


def births_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.births_by_state(_records(spark, data_dir))


def births_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.births_by_year(_records(spark, data_dir))


def least_popular_name(spark: SparkSession, data_dir: str, gender: str = "M") -> DataFrame:
    return B.least_popular_name(_records(spark, data_dir), gender)


def top_names(spark: SparkSession, data_dir: str, gender: str = "F", k: int = 10) -> DataFrame:
    return B.top_names(_records(spark, data_dir), gender, k)


def top_state(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    return B.top_state(_records(spark, data_dir), year)


def top_state_in_year(spark: SparkSession, data_dir: str, year: int = 1948) -> DataFrame:
    return B.top_state(_records(spark, data_dir), year)


def name_share_by_year(spark: SparkSession, data_dir: str, name: str = "Lucy") -> DataFrame:
    return B.name_share_by_year(_records(spark, data_dir), name)


def total_births(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.total_births(_records(spark, data_dir))


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.distinct_names(_records(spark, data_dir))


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.distinct_states(_records(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str, name: str = "Lucy") -> DataFrame:
    return B.name_history(_records(spark, data_dir), name)


def births_by_gender_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.births_by_gender_year(_records(spark, data_dir))


def top_names_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return B.top_names_per_year(_records(spark, data_dir), k)


def top_names_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return B.top_names_per_state(_records(spark, data_dir), k)


def name_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.name_rank_by_year(_records(spark, data_dir))


def name_year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.name_year_over_year_change(_records(spark, data_dir))


def name_peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.name_peak_year(_records(spark, data_dir))


def new_names_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.new_names_by_year(_records(spark, data_dir))


def unisex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.unisex_names(_records(spark, data_dir))


def births_rollup_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.births_rollup_state_year(_records(spark, data_dir))


def name_top10_streaks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return B.name_top10_streaks(_records(spark, data_dir), k)


def births_gender_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.births_gender_pivot(_records(spark, data_dir))


def state_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.state_share_by_year(_records(spark, data_dir))


def distinct_names_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.distinct_names_by_state(_records(spark, data_dir))


def name_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.name_case_variants(_records(spark, data_dir))


def likely_misspelled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.likely_misspelled_names(_records(spark, data_dir))


def duplicate_name_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verbatim repeats among all lines of the name file, valid or not."""
    return B.duplicate_lines(name_lines(spark, data_dir), "line", "line_no")


def conflicting_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.conflicting_record_ids(_records(spark, data_dir))


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_names(_records(spark, data_dir))


def approx_distinct_names_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_names_by_year(_records(spark, data_dir))


def approx_top_names(spark: SparkSession, data_dir: str, gender: str = "F", k: int = 10) -> DataFrame:
    return K.approx_top_names(_records(spark, data_dir), gender, k)


def approx_name_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_name_total_quantiles(_records(spark, data_dir))


def predict_gender_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.predict_gender_from_name(_records(spark, data_dir))


def forecast_yearly_births(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    return L.forecast_yearly_births(_records(spark, data_dir), horizon)


def name_trend_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return L.name_trend_clusters(_records(spark, data_dir), k)


def names_popular_together(spark: SparkSession, data_dir: str, k: int = 10,
                           min_share: float = 0.01) -> DataFrame:
    return L.names_popular_together(_records(spark, data_dir), "F", k, min_share)
