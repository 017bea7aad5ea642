"""Column expressions over timestamps that give the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(at: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    micros = F.unix_micros(F.col(at) if isinstance(at, str) else at)
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))


def utc_month(at: Column | str) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(at), "month").cast("date")
