"""Approximate and learned jobs meet their stated error bounds against exact answers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tallyframe.plans import names, sensors


def _within_rank(values: pd.Series, got: float, q: float, tol: float = 0.01) -> bool:
    ordered = values.sort_values().reset_index(drop=True)
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(p - q * n) <= tol * n + 1 for p in positions)


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    exact = names.distinct_names(spark, sf_dir).first().num_names
    est = names.approx_distinct_names(spark, sf_dir).first().num_names_estimate
    assert abs(est / exact - 1) <= 0.05
    per = names.approx_distinct_names_by_year(spark, sf_dir).join(
        names.births_by_gender_year(spark, sf_dir), ["year", "gender"], "full")
    assert per.where(F.col("names").isNull() | F.col("names_estimate").isNull()).count() == 0
    worst = per.agg(F.max(F.abs(F.col("names_estimate") / F.col("names") - 1))).first()[0]
    assert worst <= 0.05


def test_heavy_hitters_bounds(spark, sf_dir):
    exact = names.births_by_name(spark, sf_dir)  # both genders; restrict to F below
    recs = names.ingest_name_records(spark, sf_dir).where("gender = 'F'")
    totals = recs.groupBy("name").agg(F.sum("births").alias("b")).toPandas()
    t = totals.b.nlargest(10).min()
    got = names.approx_top_names(spark, sf_dir).toPandas()
    assert len(got) <= 10
    must = set(totals[totals.b >= 1.5 * t].name)
    assert must <= set(got.name)
    merged = got.merge(totals, on="name")
    assert (merged.b >= t / 2).all()
    assert (abs(merged.births_estimate - merged.b) <= 0.01 * totals.b.sum()).all()
    assert exact.count() > 0


def test_quantiles_within_rank_error(spark, sf_dir):
    totals = names.births_by_name(spark, sf_dir).toPandas().births
    for row in names.approx_name_total_quantiles(spark, sf_dir).collect():
        assert _within_rank(totals, row.births_total, row.q)
    readings = sensors.ingest_sensor_logs(spark, sf_dir).select(
        "station_id", "solar_panel_current").toPandas()
    finite = readings[pd.Series(readings.solar_panel_current).map(lambda v: v == v and abs(v) != float("inf"))]
    for row in sensors.approx_solar_current_quantiles(spark, sf_dir).collect():
        values = finite[finite.station_id == row.station_id].solar_panel_current
        assert _within_rank(values, row.value, row.q)


def test_gender_prediction_quality_and_holdout(spark, sf_dir):
    pred = names.predict_gender_from_name(spark, sf_dir)
    acc = pred.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.70
    labelled = names.ingest_name_records(spark, sf_dir).select("name").distinct().count()
    assert 0.1 * labelled <= pred.count() <= 0.3 * labelled
