"""The jobs against the reference SQL, run by DuckDB over the same raw tables."""

import os

import duckdb
import pytest

from pitwall import jobs
from pitwall.plans import reference_sql
from pitwall.plans.compare import differences
from pitwall.sources import datasets as D


@pytest.fixture(scope="module")
def sf(data_dir):
    path = os.path.join(data_dir, "sf0.01")
    if not os.path.exists(path):
        pytest.skip("sf0.01 tables are absent")
    return path


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    for ds in D.ALL:
        con.execute(f"CREATE VIEW {ds.name} AS SELECT * FROM read_parquet('{sf}/{ds.name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, sf, duck, name):
    df = getattr(jobs, name)(spark, sf)
    got = df.collect()
    rel = duck.execute(reference_sql.QUERIES[name])
    expected = rel.fetchall()
    assert df.columns == [c[0] for c in rel.description]
    assert differences(got, expected) == []


def test_sorted_reports_keep_their_order(spark, sf):
    ranking = [r.driver_rank for r in jobs.driver_ranking(spark, sf).collect()]
    assert ranking == sorted(ranking)
    trend = [(r.race_year, -r.avg_points) for r in jobs.top_drivers_by_year(spark, sf).collect()]
    assert trend == sorted(trend)
    preview = [(-r.race_id, r.result_id) for r in jobs.race_results_preview(spark, sf).collect()]
    assert preview == sorted(preview) and len(preview) == 20


def test_incremental_refresh_is_rerunnable(spark, data_dir):
    from pitwall.plans import build, refresh

    small = os.path.join(data_dir, "sf0.001")
    wh = build.new_warehouse(spark, "rerun-test")
    land = build.landing(spark, small)
    first = sorted(map(tuple, refresh.incremental_refresh(wh, land).collect()))
    again = sorted(map(tuple, refresh.incremental_refresh(wh, land).collect()))
    assert first == again
    assert len(first) == 12 * len(land.dates())


def test_odd_tables_load_without_failing(spark, data_dir):
    """Repeated rows, repeated keys and NULLs: conflicting drops are rejected, not fatal."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.exists(odd):
        pytest.skip("odd tables are absent")
    from pitwall.plans import build, refresh

    wh = build.built_warehouse(spark, odd)
    statuses = {r.status for r in refresh.ledger(wh).collect()}
    assert statuses <= {"loaded", "merged", "recomputed", "rejected", "empty"}
    assert jobs.driver_standings(spark, odd).count() >= 0
    assert jobs.dominant_drivers(spark, odd).count() >= 0
