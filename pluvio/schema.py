"""Column presets for hourly weather-station readings.

Operators take column names as arguments; the weather-specific names live here so
that the jobs can pass them in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export header of each measure and the clean name the jobs use, in export order.
RAW_TO_CLEAN = [
    ("precipitacao_total_horario_mm", "Precipitation"),
    ("pressao_atm_estacao_horaria_mb", "Pressure"),
    ("pressao_atm_max_hora_ant_mb", "Pressure_Max"),
    ("pressao_atm_min_hora_ant_mb", "Pressure_Min"),
    ("radiacao_global_kj_m2", "Solar_Radiation"),
    ("temperatura_ar_bulbo_seco_c", "Temperature"),
    ("temperatura_ponto_orvalho_c", "Dew_Point"),
    ("temperatura_max_hora_ant_c", "Temperature_Max"),
    ("temperatura_min_hora_ant_c", "Temperature_Min"),
    ("temperatura_orvalho_max_hora_ant_c", "Dew_Point_Max"),
    ("temperatura_orvalho_min_hora_ant_c", "Dew_Point_Min"),
    ("umidade_rel_max_hora_ant_pct", "Humidity_Max"),
    ("umidade_rel_min_hora_ant_pct", "Humidity_Min"),
    ("umidade_relativa_ar_horaria_pct", "Humidity"),
    ("vento_direcao_horaria_graus", "Wind_Direction"),
    ("vento_rajada_maxima_m_s", "Wind_Gust"),
    ("vento_velocidade_horaria_m_s", "Wind_Speed"),
]

RAW_MEASURES = [raw for raw, _ in RAW_TO_CLEAN]
CHANNELS = [clean for _, clean in RAW_TO_CLEAN]

# The nine channels kept after reduction, in the order features are listed.
CORE_CHANNELS = [
    "Precipitation", "Pressure", "Solar_Radiation", "Temperature", "Dew_Point",
    "Humidity", "Wind_Direction", "Wind_Gust", "Wind_Speed",
]
# Channels z-scored by preprocessing; precipitation keeps its unit.
SCALED_CHANNELS = [c for c in CORE_CHANNELS if c != "Precipitation"]

STATION_ATTRIBUTES = ["region", "state", "station", "station_code", "latitude", "longitude", "height"]

MISSING_CODE = -9999.0

KEY = "station_code"
TS = "Datetime"
SPLIT = "split"
RAIN = "Rain"
TARGET = "target"

TIME_FORMAT = "yyyy-MM-dd HH:mm"

_STATION_FIELDS = [
    T.StructField("region", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("station_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("height", T.DoubleType()),
]

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("record_index", T.LongType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("obs_time", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RAW_MEASURES]
    + _STATION_FIELDS
)

RAW_LATE_SCHEMA = T.StructType(
    [RAW_READINGS_SCHEMA["record_index"], T.StructField("delivered_at", T.TimestampNTZType())]
    + [f for f in RAW_READINGS_SCHEMA.fields if f.name != "record_index"]
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("Datetime", T.TimestampNTZType()),
        T.StructField("record_index", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
)

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("Datetime", T.TimestampNTZType()),
        T.StructField("split", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CORE_CHANNELS]
    + [T.StructField("Rain", T.IntegerType())]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("installed_on", T.DateType()),
    ]
)

LAG_SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("lag", T.IntegerType()),
        T.StructField("corr", T.DoubleType()),
    ]
)

RESULT_METRICS = [
    "accuracy", "balanced_accuracy", "precision_score", "recall_score",
    "f1_score", "mcc", "roc_auc", "pr_auc",
]

RESULT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("feature_set", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in RESULT_METRICS]
    + [T.StructField("time_s", T.DoubleType())]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Path of the Parquet table `name` inside the folder `base`."""
    return f"{base.rstrip('/')}/{name}.parquet"
