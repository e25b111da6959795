"""Ride record codecs: JSON messages and CSV lines, as Column expressions.

Decoding checks JSON types through Spark's VARIANT parser, so ``"123"`` and
``123`` can be told apart without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.settings import RIDE_FIELDS

# Timestamp text accepted in files and messages: ISO-8601 date and time with
# 'T' or a space between them, an optional fraction and an optional UTC zone.
ISO_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|\+00:00)?$"
# Integer and decimal number text (CSV fields).
INTEGER = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
COORDINATES = ("start_lon", "start_lat", "end_lon", "end_lat")


def parse_utc_time(text: Column) -> Column:
    """Parse ISO-8601 UTC text to a timestamp; anything else gives null.

    Text without a zone is read as UTC whatever the session time zone is.
    """
    normalized = F.regexp_replace(text, ISO_TIME, "$1T$2Z")
    return F.when(text.rlike(ISO_TIME), normalized.try_cast("timestamp"))


def encode_ride_json(prefix: str = "") -> Column:
    """UTF-8 JSON of the nine ride fields, nulls kept, times with microseconds.

    NaN coordinates are written as the string "NaN"; other floats use the
    shortest text that reads back as the same float.
    """
    fields = [F.col(f"{prefix}{name}").alias(name) for name in RIDE_FIELDS]
    return F.to_json(F.struct(*fields), {"timestampFormat": JSON_TIME_FORMAT, "ignoreNullFields": "false"})


def decode_ride_json(messages: DataFrame, column: str = "value") -> DataFrame:
    """Add ``_ride``: the decoded ride and ``ok``, false for undecodable bytes.

    A message decodes when it is UTF-8 JSON of one object whose ride_id is a
    JSON integer and whose is_start is a JSON boolean. Optional fields that are
    missing, null or of another type give null; unknown fields are ignored, also
    repeated ones. Anything after the object makes the message undecodable.
    The JSON is parsed once per message (one projection), then each field's
    type and value are read from the parsed VARIANT.
    """
    keep = list(messages.columns)
    text = F.col(column).cast("string")
    # the parser stops after the first value; in brackets, anything that follows it breaks or lengthens the array
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    parsed = messages.select(*keep, F.try_parse_json(F.when(F.is_valid_utf8(text) & alone, text)).alias("_v"))

    def typ(name: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(F.col("_v"), f"$.{name}", "variant"))

    names = ("ride_id", "is_start", "start_time", "end_time", *COORDINATES, "passenger_cnt")
    typed = parsed.select(*keep, "_v", F.schema_of_variant(F.col("_v")).alias("_root"),
                          *[typ(n).alias(f"_type_{n}") for n in names])

    v = F.col("_v")

    def as_text(name: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", "string")

    def time_field(name: str) -> Column:
        return F.when(F.col(f"_type_{name}") == F.lit("STRING"), parse_utc_time(as_text(name)))

    def float_field(name: str) -> Column:
        t = F.col(f"_type_{name}")
        numeric = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return (F.when(numeric, F.try_variant_get(v, f"$.{name}", "float"))
                .when((t == F.lit("STRING")) & (as_text(name) == F.lit("NaN")), F.lit(float("nan")).cast("float")))

    def passengers() -> Column:
        t = F.col("_type_passenger_cnt")
        trimmed = F.trim(as_text("passenger_cnt"))
        return (F.when(t == F.lit("BIGINT"), F.try_variant_get(v, "$.passenger_cnt", "smallint"))
                .when((t == F.lit("STRING")) & trimmed.rlike(INTEGER), trimmed.try_cast("smallint")))

    ok = F.coalesce(F.col("_root").startswith("OBJECT") & (F.col("_type_ride_id") == F.lit("BIGINT"))
                    & (F.col("_type_is_start") == F.lit("BOOLEAN")), F.lit(False))
    fields = [
        F.try_variant_get(v, "$.ride_id", "bigint").alias("ride_id"),
        F.try_variant_get(v, "$.is_start", "boolean").alias("is_start"),
        time_field("start_time").alias("start_time"),
        time_field("end_time").alias("end_time"),
        *[float_field(c).alias(c) for c in COORDINATES],
        passengers().alias("passenger_cnt"),
    ]
    flagged = typed.select(*keep, ok.alias("_ok"), *fields)
    return flagged.select(*keep, F.struct(F.col("_ok").alias("ok"),
                                          *[F.when(F.col("_ok"), F.col(n)).alias(n) for n in RIDE_FIELDS]).alias("_ride"))


# Plain decimal number text, as written in ride files.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# Spaces, tabs and carriage returns trimmed from both ends of lines and fields.
_EDGE_BLANKS = r"^[ \t\r]+|[ \t\r]+$"
CSV_FIELD_CHECKS = ("field_count",) + RIDE_FIELDS


def trim_blanks(text: Column) -> Column:
    """Remove spaces, tabs and carriage returns at both ends."""
    return F.regexp_replace(text, _EDGE_BLANKS, "")


def parse_ride_csv(lines: DataFrame, column: str = "value") -> DataFrame:
    """Classify each line of a headerless ride CSV file and type its fields.

    Adds ``status`` (``skipped`` for blank and header lines, ``valid`` or
    ``invalid``), ``reason`` (the first failed check of an invalid line) and
    the nine typed ride fields, set for valid lines only. Each step is its own
    projection, so every field is trimmed, matched and cast once per line.
    """
    keep = list(lines.columns)
    n_fields = len(RIDE_FIELDS)
    raw = [f"_f{i}" for i in range(n_fields)]
    typed = [f"_t{i}" for i in range(n_fields)]

    step = lines.select(*keep, trim_blanks(F.col(column)).alias("_text"))
    step = step.select(*keep, "_text", F.split("_text", ",", -1).alias("_parts"))
    step = step.select(*keep, "_text", F.size("_parts").alias("_n"),
                       *[trim_blanks(F.get(F.col("_parts"), i)).alias(raw[i]) for i in range(n_fields)])

    f = [F.col(c) for c in raw]
    flag = F.lower(f[1])
    values = [
        F.when(f[0].rlike(INTEGER), f[0].try_cast("bigint")),
        F.when(flag == F.lit("true"), F.lit(True)).when(flag == F.lit("false"), F.lit(False)),
        parse_utc_time(f[2]),
        parse_utc_time(f[3]),
        *[F.when(f[i] == F.lit("NaN"), F.lit(float("nan")).cast("float"))
           .when(f[i].rlike(PLAIN_DECIMAL), f[i].try_cast("float")) for i in (4, 5, 6, 7)],
        F.when(f[8].rlike(INTEGER), f[8].try_cast("smallint")),
    ]
    step = step.select(*keep, "_text", "_n", *raw, *[v.alias(t) for v, t in zip(values, typed)])

    t = [F.col(c) for c in typed]
    empty = [F.col(c) == F.lit("") for c in raw]
    checks = [("field_count", F.col("_n") != F.lit(n_fields)), ("ride_id", t[0].isNull()), ("is_start", t[1].isNull())]
    checks += [(RIDE_FIELDS[i], ~empty[i] & t[i].isNull()) for i in range(2, n_fields)]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    skipped = (F.col("_text") == F.lit("")) | (F.col(raw[0]) == F.lit("ride_id"))
    step = step.select(*keep, *typed, skipped.alias("_skipped"), reason.alias("_reason"))

    status = (F.when(F.col("_skipped"), F.lit("skipped"))
              .when(F.col("_reason").isNull(), F.lit("valid")).otherwise(F.lit("invalid")))
    step = step.select(*keep, *typed, status.alias("status"), "_reason")
    valid = F.col("status") == F.lit("valid")
    return step.select(
        *keep, "status",
        F.when(F.col("status") == F.lit("invalid"), F.col("_reason")).alias("reason"),
        *[F.when(valid, F.col(tc)).alias(name) for tc, name in zip(typed, RIDE_FIELDS)],
    )
