"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from tallyframe.plans import names, sensors


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_distributed_and_scan_is_pruned(spark, sf_dir):
    plan = _plan(names.top_names(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan
    assert "FileScan parquet [line" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(names.top_names_per_year(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_questions_share_one_input_pass(spark, sf_dir):
    # The share question aggregates name and total births in one hash aggregate.
    plan = _plan(names.name_share_by_year(spark, sf_dir))
    assert "Join" not in plan


def test_log_scan_reads_three_columns_and_filters_by_path(spark, sf_dir):
    plan = _plan(sensors.scan_sensor_logs(spark, sf_dir))
    assert "ReadSchema: struct<path:string,line_number:int,line:string>" in plan or \
        "FileScan parquet [path" in plan
    assert "RLIKE(path" in plan


def test_time_sort_is_range_partitioned(spark, sf_dir):
    from tallyframe.operators import readings as R
    plan = _plan(R.sort_readings_by_time(sensors.ingest_sensor_logs(spark, sf_dir)))
    assert "rangepartitioning" in plan


def test_sender_quality_joins_only_small_aggregates(spark, sf_dir):
    plan = _plan(sensors.feed_sender_quality(spark, sf_dir))
    assert "SortMergeJoin" not in plan


def test_ordered_scan_never_shuffles_the_slices_by_partition_id(spark, sf_dir):
    plan = _plan(sensors.missing_sequence_numbers(spark, sf_dir))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_anomaly_filters_do_not_compute_the_mean_again(spark, sf_dir):
    plan = sensors.solar_current_anomalies(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    deviations = [line for line in plan.splitlines() if "SQRT" in line]
    assert deviations and all("- window_mean#" in line for line in deviations)


def test_feed_windows_shuffle_readings_once(spark, sf_dir):
    plan = _plan(sensors.sliding_max_solar_current(spark, sf_dir))
    assert plan.count("Exchange") == 1
