"""Physical and modelling constants shared across jobs."""

# Turbine specification for the fleet: rated power, and the cut-in, rated and cut-out wind speeds.
RATED_KW = 3600.0
CUT_IN_MS = 3.0
RATED_WIND_MS = 12.0
CUT_OUT_MS = 25.0

# Outdoor temperatures below which buildings are heated and above which they are cooled.
HEATING_BASE_C = 18.0
COOLING_BASE_C = 24.0

# The reference weather station used for all meters.
PRIMARY_STATION_ID = 1

# Demand features use lags of one hour, one day and one week, and a one-day rolling window.
LAGS = (1, 24, 168)
ROLLING_WINDOW_SIZE = 24

# Length of the chronological hold-out, and the random seed for models and fault injection.
TEST_DAYS = 60
SEED = 20260626
