"""Archive whole seasons of race results in a table that the catalog owns.

Unlike the stored layers, whose files stay when a table is dropped from the catalog,
dropping the archive removes its files too.  Seasons are appended as they are: one
archived twice is there twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = (
    "race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, driver_name STRING, driver_number INT, "
    "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, race_time STRING, points DOUBLE, position INT, created_date TIMESTAMP"
)


def create_archive(spark: SparkSession, table: str) -> None:
    """Create the empty archive, if it isn't there, as a managed table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({COLUMNS}) USING parquet")


def archive_seasons(race_results: DataFrame, table: str, seasons: Iterable[int]) -> DataFrame:
    """Append each of ``seasons`` to the archive and return all of it.

    ``insertInto`` goes by position, so the columns are put in the archive's order first.
    """
    spark = race_results.sparkSession
    create_archive(spark, table)
    rows = race_results.select(*spark.table(table).columns)
    for season in seasons:
        rows.filter(F.col("race_year") == season).write.insertInto(table)
    return spark.table(table)
