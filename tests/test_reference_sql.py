"""Every job with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from tallyframe.plans import names, reference_sql, sensors

from .compare import assert_same, duck

JOBS = {**{n: getattr(names, n) for n in dir(names)}, **{n: getattr(sensors, n) for n in dir(sensors)}}


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("name", sorted(reference_sql.REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf_dir, con, name):
    expected = con.execute(reference_sql.REFERENCE_SQL[name]).df()
    assert_same(JOBS[name](spark, sf_dir), expected)


@pytest.mark.parametrize("name", ["name_history", "name_share_by_year"])
def test_name_parameter_on_a_name_in_the_data(spark, sf_dir, con, name):
    sql = reference_sql.REFERENCE_SQL[name].replace("'Lucy'", "'Rile'")
    expected = con.execute(sql).df()
    assert len(expected) > 0
    assert_same(JOBS[name](spark, sf_dir, name="Rile"), expected)
