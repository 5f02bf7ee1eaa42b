"""Lap-by-lap reports over small made-up races."""

from pitwall.plans import reports

LAPS = "race_id long, driver_id long, lap int, position int, milliseconds int"


def rows(df):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_positions_skip_unknown_laps(spark):
    laps = [(1, 7, 1, 5, 1), (1, 7, 2, None, 1), (1, 7, 3, 3, 1), (1, 7, 5, 4, 1), (1, 8, 1, None, 1), (2, 7, 1, 2, 1)]
    found = rows(reports.lap_position_changes(spark.createDataFrame(laps, LAPS)))
    assert found == {(1, 7, 5, 4, 2, 1), (1, 8, None, None, 0, 0), (2, 7, 2, 2, 0, 0)}


def test_gap_is_unknown_after_a_missing_lap(spark):
    laps = [(1, 7, 1, 1, 100), (1, 7, 2, 1, 100), (1, 8, 0, 1, 5), (1, 8, 1, 2, 130), (1, 8, 3, 2, 90), (1, 9, 1, 3, None), (1, 9, 2, 3, 80)]
    found = rows(reports.lap_gap_to_leader(spark.createDataFrame(laps, LAPS)))
    assert found == {(1, 7, 1, 100, 0), (1, 7, 2, 200, 0), (1, 8, 0, None, None), (1, 8, 1, 130, 30), (1, 8, 3, None, None), (1, 9, 1, None, None), (1, 9, 2, None, None)}


def test_stints_between_stops(spark):
    laps = [(1, 7, n, 1, 1) for n in range(1, 11)] + [(1, 8, 1, 1, 1), (2, 7, 1, 1, 1)]
    stops = spark.createDataFrame([(1, 7, 4), (1, 7, 4), (1, 7, 10), (1, 9, 1)], "race_id long, driver_id long, lap int")
    found = rows(reports.pit_stop_strategy(stops, spark.createDataFrame(laps, LAPS)))
    assert found == {(1, 7, 3, (4, 0, 6, 0)), (1, 8, 0, (1,)), (1, 9, 1, (0, 0))}
