"""Column expressions used by ingestion and reporting.

Spark runs with ANSI mode on, so expressions that meet dirty input use the
tolerant forms (``try_to_timestamp``, ``get``) that yield NULL instead of
failing the job.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a race start once date and time are joined with one space.
RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Race start from a DATE and an ``HH:mm:ss`` text.

    NULL when the time is NULL, empty, the unknown marker or not a valid time
    of day; the row itself is kept.
    """
    date = F.col(date) if isinstance(date, str) else date
    time = F.col(time) if isinstance(time, str) else time
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time)
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT))


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname, exactly as stored; NULL if either is NULL."""
    forename = F.col(forename) if isinstance(forename, str) else forename
    surname = F.col(surname) if isinstance(surname, str) else surname
    return F.concat(forename, F.lit(" "), surname)


def name_token(name: Column | str, index: int) -> Column:
    """The zero-based ``index``-th piece of a text split at every single space.

    A missing piece gives NULL rather than an error.
    """
    name = F.col(name) if isinstance(name, str) else name
    return F.get(F.split(name, " "), index)


def era_score(position: Column | str, base: int = 11) -> Column:
    """Era-neutral score of a finishing position: ``base - position``."""
    position = F.col(position) if isinstance(position, str) else position
    return (F.lit(base) - position).cast("int")


def rounded_mean(total: Column | str, count: Column | str, scale: int = 3) -> Column:
    """``total / count`` rounded half up to ``scale`` decimals, computed exactly.

    Integer arithmetic avoids the double rounding of casting a double (or a
    scale-6 decimal quotient) to three places: for non-negative inputs,
    ``(2 * 10^s * total + count) DIV (2 * count)`` is the quotient in units of
    ``10^-s`` rounded half up.  NULL when ``count`` is zero or NULL.
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    numerator = F.lit(2 * 10**scale).cast("long") * total.cast("long") + count.cast("long")
    denominator = F.lit(2).cast("long") * count.cast("long")
    # a - pmod(a, b) is a multiple of b, so the division below is exact.
    units = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")
    units = F.when(denominator > 0, units)
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.cast("decimal(38,0)") * step).cast(f"decimal(10,{scale})")


def lineage(data_source: str, file_date: str, load_time: dt.datetime) -> dict[str, Column]:
    """The three lineage stamps: source text, drop date and one load time."""
    return {
        "data_source": F.lit(data_source).cast("string"),
        "file_date": F.lit(file_date).cast("string"),
        "ingestion_date": F.lit(load_time).cast("timestamp"),
    }


def utc_now() -> dt.datetime:
    """The load clock: one value per load, naive UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
