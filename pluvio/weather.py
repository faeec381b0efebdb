"""The rain-forecast preset: station list, compass, column names and units.

Every operator in the library takes its columns and constants as arguments;
this module holds the values that make them a next-day rainfall pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass

# The six stations whose history trains the rain model.
STATIONS = [
    "Brindamere", "Corvanna", "CorvannaAirport",
    "Wyndalup", "Ostrelly", "OstrellyAirport",
]

# The 16 compass points in clockwise order from north; point i lies at 22.5 * i degrees.
COMPASS_POINTS = [
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
]
COMPASS_STEP_DEGREES = 22.5
COMPASS = {p: COMPASS_STEP_DEGREES * i for i, p in enumerate(COMPASS_POINTS)}


@dataclass(frozen=True)
class Measurement:
    """One numeric reading under its three names.

    raw: the name in the station history (training input).
    unit: the display name with its unit, used in saved state and upload headers.
    column: the same name made safe for columns and Parquet (unit spelled out).
    """

    raw: str
    unit: str
    column: str


# The 16 measurements in table order: history name, unit name, column name.
MEASUREMENTS = [
    Measurement("MinTemp", "MinTemp (°C)", "MinTemp_degC"),
    Measurement("MaxTemp", "MaxTemp (°C)", "MaxTemp_degC"),
    Measurement("Rainfall", "RainfallToday (mm)", "RainfallToday_mm"),
    Measurement("Evaporation", "Evaporation (mm)", "Evaporation_mm"),
    Measurement("Sunshine", "Sunshine (h)", "Sunshine_h"),
    Measurement("WindGustSpeed", "WindGustSpeed (km/h)", "WindGustSpeed_kmh"),
    Measurement("WindSpeed9am", "WindSpeed9am (km/h)", "WindSpeed9am_kmh"),
    Measurement("WindSpeed3pm", "WindSpeed3pm (km/h)", "WindSpeed3pm_kmh"),
    Measurement("Humidity9am", "Humidity9am (%)", "Humidity9am_pct"),
    Measurement("Humidity3pm", "Humidity3pm (%)", "Humidity3pm_pct"),
    Measurement("Pressure9am", "Pressure9am (hPa)", "Pressure9am_hPa"),
    Measurement("Pressure3pm", "Pressure3pm (hPa)", "Pressure3pm_hPa"),
    Measurement("Cloud9am", "Cloud9am (oktas)", "Cloud9am_oktas"),
    Measurement("Cloud3pm", "Cloud3pm (oktas)", "Cloud3pm_oktas"),
    Measurement("Temp9am", "Temp9am (°C)", "Temp9am_degC"),
    Measurement("Temp3pm", "Temp3pm (°C)", "Temp3pm_degC"),
]

RAW_MEASUREMENTS = [m.raw for m in MEASUREMENTS]
UNIT_MEASUREMENTS = [m.unit for m in MEASUREMENTS]
COLUMN_MEASUREMENTS = [m.column for m in MEASUREMENTS]
UNIT_TO_COLUMN = {m.unit: m.column for m in MEASUREMENTS}
RAW_TO_COLUMN = {m.raw: m.column for m in MEASUREMENTS}

WIND_COLUMNS = ["WindGustDir", "WindDir9am", "WindDir3pm"]
CATEGORICAL_COLUMNS = WIND_COLUMNS + ["RainToday"]

# Column order of the station history (training input), 23 columns.
HISTORY_COLUMNS = [
    "Date", "Location", "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine",
    "WindGustDir", "WindGustSpeed", "WindDir9am", "WindDir3pm", "WindSpeed9am",
    "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm",
    "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm", "RainToday", "RainTomorrow",
]
HISTORY_TEXT_COLUMNS = ["Date", "Location"] + WIND_COLUMNS + ["RainToday", "RainTomorrow"]

# Column order of a scoring request in display names (upload header order), 22 columns.
REQUEST_UNIT_COLUMNS = [
    "Date", "Location", "MinTemp (°C)", "MaxTemp (°C)", "RainfallToday (mm)",
    "Evaporation (mm)", "Sunshine (h)", "WindGustDir", "WindGustSpeed (km/h)",
    "WindDir9am", "WindDir3pm", "WindSpeed9am (km/h)", "WindSpeed3pm (km/h)",
    "Humidity9am (%)", "Humidity3pm (%)", "Pressure9am (hPa)", "Pressure3pm (hPa)",
    "Cloud9am (oktas)", "Cloud3pm (oktas)", "Temp9am (°C)", "Temp3pm (°C)", "RainToday",
]
# The same 22 columns under their history names.
REQUEST_RAW_COLUMNS = [c for c in HISTORY_COLUMNS if c != "RainTomorrow"]


def _safe(name: str) -> str:
    return {m.unit: m.column for m in MEASUREMENTS}.get(name, RAW_TO_COLUMN.get(name, name))


# Column order of a scoring request in column-safe names, 22 columns.
REQUEST_COLUMNS = [_safe(c) for c in REQUEST_UNIT_COLUMNS]

# The 25 network inputs in saved order (display names).
FEATURE_NAMES = (
    UNIT_MEASUREMENTS
    + ["RainToday"]
    + [f"{c}_{f}" for c in WIND_COLUMNS + ["Month"] for f in ("sin", "cos")]
)

# Targets of the prepared history.
TARGET_AMOUNT = "RainfallTomorrow_mm"
TARGET_LABEL = "RainTomorrow"

# Prediction columns of a scored row.
PRED_AMOUNT = "pred_RainfallTomorrow_mm"
PRED_PROB = "pred_RainTomorrow_prob"
PRED_LABEL = "pred_RainTomorrow"
PREDICTION_COLUMNS = [PRED_AMOUNT, PRED_PROB, PRED_LABEL]

# Tokens that mean a missing cell in uploaded or exported CSV text.
MISSING_TOKENS = ["", "NA", "NaN", "nan", "-nan", "null", "NULL", "N/A", "#N/A", "None", "n/a"]

# Network shape: inputs, two hidden layers, one output.
LAYER_SIZES = (25, 64, 32, 1)

DEFAULT_MODEL_VERSION = "rain-2022-01"
