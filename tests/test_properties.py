"""Properties: totals add up, and results do not depend on partitioning."""

from __future__ import annotations

import pytest

from tallyframe.plans import names, sensors


def test_yearly_totals_add_up(spark, sf_dir):
    total = names.total_births(spark, sf_dir).first().total_births
    yearly = sum(r.births for r in names.births_by_year(spark, sf_dir).collect())
    by_name = sum(r.births for r in names.births_by_name(spark, sf_dir).collect())
    assert total == yearly == by_name


def test_ingest_and_rejects_partition_the_lines(spark, sf_dir):
    lines = sensors.scan_sensor_logs(spark, sf_dir).count()
    kept = sensors.ingest_sensor_logs(spark, sf_dir).count()
    rejected = sensors.rejected_sensor_lines(spark, sf_dir).count()
    assert kept + rejected == lines
    name_lines = names.name_lines(spark, sf_dir).count()
    assert names.ingest_name_records(spark, sf_dir).count() + \
        names.rejected_name_lines(spark, sf_dir).count() == name_lines


@pytest.mark.parametrize("job", [
    sensors.missing_sequence_numbers, sensors.station_sessions, sensors.late_feed_readings,
    names.top_names_per_year, sensors.sort_readings_by_time,
])
def test_results_do_not_depend_on_partitioning(spark, sf_dir, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(map(repr, r)) for r in job(spark, sf_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = sorted(tuple(map(repr, r)) for r in job(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
