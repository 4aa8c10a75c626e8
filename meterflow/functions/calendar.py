"""Calendar attributes and their cyclical encodings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.clock import utc_date, utc_hour

# Meteorological seasons of three months each, the first beginning in December.
SEASONS = ("winter", "spring", "summer", "autumn")


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def season(day: Column | str) -> Column:
    return F.get(F.lit(list(SEASONS)), (F.month(day) % 12 / 3).cast("int"))


def cyclical_features(ts: str = "ts") -> dict[str, Column]:
    """Encode hour of day and day of year as sine/cosine pairs, so that 23:00 is adjacent to 00:00.

    Assumes a 365-day year, so the last day of a leap year has the same encoding as 1 January.
    """
    hour_angle = utc_hour(ts) * math.tau / 24
    year_angle = F.dayofyear(utc_date(ts)) * math.tau / 365
    return {
        "hour_sin": F.sin(hour_angle),
        "hour_cos": F.cos(hour_angle),
        "doy_sin": F.sin(year_angle),
        "doy_cos": F.cos(year_angle),
    }
