"""Formulas for building load and wind power."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.config import (
    COOLING_BASE_C,
    CUT_IN_MS,
    CUT_OUT_MS,
    HEATING_BASE_C,
    RATED_KW,
    RATED_WIND_MS,
)


def degree_hours(
    temperature: str = "tavg_c",
    *,
    heating_base: float = HEATING_BASE_C,
    cooling_base: float = COOLING_BASE_C,
    unknown: float | None = None,
) -> dict[str, Column]:
    """Return heating (``hdh``) and cooling (``cdh``) degree-hours, or ``unknown`` if the temperature is null."""
    celsius = F.col(temperature)

    def clip_at_zero(degrees: Column) -> Column:
        return F.when(celsius.isNotNull(), F.greatest(degrees, F.lit(0.0))).otherwise(
            unknown
        )

    return {
        "hdh": clip_at_zero(heating_base - celsius),
        "cdh": clip_at_zero(celsius - cooling_base),
    }


def peak_ratios() -> dict[str, Column]:
    """Compute the peak-to-average ratio and load factor from ``peak_kw`` and ``mean_kw``; null if undefined."""
    return {
        "par": F.try_divide("peak_kw", "mean_kw"),
        "load_factor": F.try_divide("mean_kw", "peak_kw"),
    }


def standard_curve_kw(wind_ms: Column, rated_kw: float = RATED_KW) -> Column:
    """Return the ideal turbine output: cubic from cut-in to rated wind speed, flat until cut-out, else zero."""
    ramp = F.least((wind_ms - CUT_IN_MS) / (RATED_WIND_MS - CUT_IN_MS), F.lit(1.0))
    is_operating = (wind_ms >= CUT_IN_MS) & (wind_ms < CUT_OUT_MS)
    return F.when(is_operating, rated_kw * ramp**3).when(~is_operating, 0.0)
