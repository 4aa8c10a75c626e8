"""Spark jobs for hourly energy time series: meters, wind turbines and weather stations."""

__version__ = "0.1.0"
