"""Team-mates, stints, leads, split names and forecasts over small made-up seasons."""

import random

import numpy as np
import pytest

from pitwall.plans import forecast

LAPS = "race_id long, driver_id long, lap int, position int, milliseconds int"


def rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def season_tables(spark, last_position=None):
    """Five made-up seasons in which the grid mostly decides; ``last_position`` replaces all finishes of the last one."""
    draw, results = random.Random(5), []
    for race in range(60):
        order = sorted(range(20), key=lambda driver: driver + draw.gauss(0, 4))
        for grid, driver in enumerate(order, 1):
            place = grid + round(draw.gauss(0, 3))
            place = None if draw.random() < 0.1 else max(1, place)
            results.append((len(results), race, driver, driver // 2, 0 if draw.random() < 0.02 else grid, place))
    if last_position:
        results = [(*r[:5], last_position) if r[1] >= 48 else r for r in results]
    results.append((9999, 59, 77, 77, 0, None))
    return (
        spark.createDataFrame(results, "result_id long, race_id long, driver_id long, constructor_id long, grid int, position int"),
        spark.createDataFrame([(race, 2000 + race // 12) for race in range(60)], "race_id long, race_year int"),
        spark.createDataFrame([(0, 0, 1)], "race_id long, driver_id long, position int"),
    )


def test_forecast_beats_the_average_and_ignores_the_outcome(spark):
    results, races, timed = season_tables(spark)
    found = {r.result_id: r.probability for r in forecast.points_finish_forecast(results, races, timed).collect()}
    all_rows = results.collect()
    top = {r.result_id: float(r.position is not None and r.position <= 10) for r in all_rows}
    assert set(found) == {r.result_id for r in all_rows if r.race_id >= 48}
    assert all(0 <= p <= 1 for p in found.values())
    share = np.mean([top[r.result_id] for r in all_rows if r.race_id < 48])
    assert np.mean([(p - top[i]) ** 2 for i, p in found.items()]) < 0.8 * np.mean([(share - top[i]) ** 2 for i in found])
    changed = forecast.points_finish_forecast(*season_tables(spark, last_position=3)).collect()
    assert {r.result_id: r.probability for r in changed} == pytest.approx(found, abs=1e-6)


def test_forecast_without_earlier_seasons(spark):
    results, races, timed = season_tables(spark)
    only = forecast.points_finish_forecast(results, races.filter("race_year = 2002"), timed)
    assert {r.probability for r in only.collect()} == {0.5}
    assert forecast.points_finish_forecast(results, races.filter("false"), timed).count() == 0
