"""Column names of a harvest record, grouped by their role in the jobs."""

RECORD_ID = "record_id"
TARGET = "crop_yield"

# Production is yield times area, so using it as a feature would leak the target.
LEAKAGE_COLUMN = "production"

CATEGORICAL_FEATURES = ("crop", "season", "state")
FARM_INPUTS = ("area", "annual_rainfall", "fertilizer", "pesticide")
NUMERIC_FEATURES = ("crop_year", *FARM_INPUTS)
MEASURES = (*FARM_INPUTS, TARGET)
NUMERIC_COLUMNS = (*NUMERIC_FEATURES, TARGET)
INTENSITY_COLUMNS = ("fertilizer_per_ha", "pesticide_per_ha")

# The nine value columns of a cleaned record, in output order.
VALUE_COLUMNS = ("crop", "crop_year", "season", "state", *MEASURES)
