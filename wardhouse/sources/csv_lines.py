"""Parsing raw CSV delivery lines (one physical line per row) with the declared
encounter schema, and quarantining lines that fail.

Rules: fields are comma-separated; a field in double quotes may hold commas, with ""
for one quote; there must be exactly as many fields as the header; an empty field is
NULL; timestamps read yyyy-MM-ddTHH:mm:ssZ and must be real times, kept as the same
wall time without zone; amounts are plain decimals with at most two decimals. Line 1
of each file is the header (a byte-order mark there is irrelevant) and empty lines are
ignored. The first failing check names the quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse import schemas

FIELDS = [n for n, _ in schemas.ENCOUNTER_CSV_FIELDS]
TIMESTAMP_FIELDS = [n for n, t in schemas.ENCOUNTER_CSV_FIELDS if isinstance(t, T.TimestampNTZType)]
MONEY_FIELDS = [n for n, t in schemas.ENCOUNTER_CSV_FIELDS if isinstance(t, T.DecimalType)]
TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
NUMBER_PATTERN = "^-?[0-9]+([.][0-9]{1,2})?$"
QUOTED_FIELD = '"[^"]*"'  # doubled quotes inside a field make two adjacent matches

FIELD_COUNT, BAD_TIMESTAMP, BAD_NUMBER = "field_count", "bad_timestamp", "bad_number"
PARSED_COLUMNS = ["file_name", "line_no"] + FIELDS


def field_count(line: F.Column) -> F.Column:
    """Commas outside quoted fields, plus one."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "")
    return F.length(F.regexp_replace(unquoted, "[^,]", "")) + 1


def _raw_fields(line: F.Column) -> F.Column:
    schema = ", ".join(f"`{n}` string" for n in FIELDS)
    return F.from_csv(line, schema, {"escape": '"', "quote": '"', "mode": "PERMISSIVE"})


def _timestamp(value: F.Column) -> F.Column:
    parsed = F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT))
    return F.when(value.rlike(TIMESTAMP_PATTERN), parsed.cast("timestamp_ntz"))


def _amount(value: F.Column) -> F.Column:
    return F.when(value.rlike(NUMBER_PATTERN), value.try_cast("decimal(18,2)"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-header, non-empty lines."""
    return lines.where((F.col("line_no") != 1) & (F.col("line") != ""))


def validate(lines: DataFrame) -> DataFrame:
    """Data lines with their parsed fields and the first failing check (NULL if none)."""
    rows = data_lines(lines).withColumn("_n", field_count(F.col("line"))).withColumn("_f", _raw_fields(F.col("line")))
    typed = []
    bad_ts = F.lit(False)
    bad_num = F.lit(False)
    for name, dtype in schemas.ENCOUNTER_CSV_FIELDS:
        raw = F.col(f"_f.`{name}`")
        if name in TIMESTAMP_FIELDS:
            val = _timestamp(raw)
            bad_ts = bad_ts | (raw.isNotNull() & val.isNull())
        elif name in MONEY_FIELDS:
            val = _amount(raw)
            bad_num = bad_num | (raw.isNotNull() & val.isNull())
        else:
            val = raw
        typed.append(val.cast(dtype).alias(name))
    reason = (
        F.when(F.col("_n") != len(FIELDS), F.lit(FIELD_COUNT))
        .when(bad_ts, F.lit(BAD_TIMESTAMP))
        .when(bad_num, F.lit(BAD_NUMBER))
    )
    return rows.select("file_name", "line_no", "line", *typed, reason.alias("reason"))


def parsed(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
