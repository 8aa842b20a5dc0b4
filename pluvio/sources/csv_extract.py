"""Raw CSV extract files, delivered as one row per text line, parsed into typed readings.

Each file's first line is its header. Each line is split once, on commas outside double
quotes, and its fields are found through the file's own header. Every field is validated by
pattern before it is cast, so a bad line never raises: it goes to the quarantine with its
file, line number and reason. So do all lines of a file that doesn't start with a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.schema import RAW_READINGS_SCHEMA, RAW_TO_CLEAN, TS
from pluvio.sources.readings import observation_time

FIELD_COUNT = len(RAW_READINGS_SCHEMA.fields)
NAMES = sorted(f.name for f in RAW_READINGS_SCHEMA.fields)
# A comma and the field behind it: quoted stretches may hold commas, an open one runs to the end.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def split_fields(line: Column) -> Column:
    """The fields of a CSV line, outer quotes removed and doubled quotes undone."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1), _unquote)


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 1), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines) from a (file_name, line_no, line) table."""
    text = lines.select("file_name", "line_no", _strip_cr(F.col("line")).alias("text"))
    headers = text.groupBy("file_name").agg(F.min_by("text", "line_no").alias("header"))
    headers = headers.withColumn("_names", split_fields(F.col("header")))
    headers = headers.withColumn("_names", F.when(F.sort_array("_names") == F.array(*[F.lit(n) for n in NAMES]), F.col("_names")))
    is_header = F.col("_names").isNotNull() & (F.col("text") == F.col("header"))
    body = text.join(headers, "file_name").where((F.trim(F.col("text")) != "") & ~is_header)
    split = body.select("file_name", "line_no", "_names", split_fields(F.col("text")).alias("_fields"))
    # Filters can't pass a generator, so they don't repeat the split.
    values = [F.get("_fields", F.array_position("_names", name).cast("int") - 1).alias(name) for name in NAMES]
    counts = [F.size("_fields").alias("_n"), F.col("_names").isNotNull().alias("_headed")]
    named = split.select("file_name", "line_no", F.inline(F.array(F.struct(*counts, *values))))

    def field(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(""))

    measures_ok = F.lit(True)
    for raw, _ in RAW_TO_CLEAN:
        v = field(raw)
        measures_ok = measures_ok & (v.isNull() | v.rlike(_DECIMAL))
    typed = named.select(
        "file_name",
        "line_no",
        "_n",
        "_headed",
        field("record_index").alias("record_index"),
        field("obs_date").alias("obs_date"),
        field("obs_time").alias("obs_time"),
        field("station_code").alias("station_code"),
        *[field(raw).alias(raw) for raw, _ in RAW_TO_CLEAN],
        measures_ok.alias("_measures_ok"),
    ).withColumn(TS, observation_time())
    reason = (
        F.when(~F.col("_headed"), F.lit("no_header"))
        .when(F.col("_n") != FIELD_COUNT, F.lit("field_count"))
        .when(~F.coalesce(F.col("record_index").rlike(_INTEGER), F.lit(False)), F.lit("record_index"))
        .when(F.col(TS).isNull(), F.lit("timestamp"))
        .when(~F.col("_measures_ok"), F.lit("measure_not_decimal"))
    )
    checked = typed.withColumn("reason", reason)

    def measure(raw: str) -> Column:
        v = F.col(raw).try_cast("double")
        return F.when(v == F.lit(-9999.0), F.lit(None).cast("double")).otherwise(v)

    good = checked.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "station_code",
        TS,
        F.col("record_index").try_cast("bigint").alias("record_index"),
        *[measure(raw).alias(clean) for raw, clean in RAW_TO_CLEAN],
    )
    bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return good, bad
