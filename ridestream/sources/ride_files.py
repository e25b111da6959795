"""Headerless CSV ride files: lines, validation, typed rides and rejects.

Files land gzip-compressed, one or two per hour. Gzip cannot be split, so a
file is read by one task; scale comes from the number of files. Lines are
classified with JVM expressions only (see ``functions.codec.parse_ride_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions.codec import parse_ride_csv


def percent_decoded(text):
    """Percent-decode a URI string; a literal '+' stays a '+'."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _lines_of_files(files: DataFrame, folder: str) -> DataFrame:
    prefix = folder.rstrip("/") + "/"
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    path = F.regexp_replace(F.col("_file"), r"^.*?" + _quote(prefix), "")
    return (files.withColumn("_file", percent_decoded(F.input_file_name()))
            .select(path.alias("path"), F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"))
            .select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"))


def _quote(s: str) -> str:
    import re
    return re.escape(s.split("://", 1)[-1])


def read_ride_file_lines(spark: SparkSession, folder: str, glob: str = "*.csv*") -> DataFrame:
    """Lines of every ride file below ``folder``: path (relative), line_no (1-based), value.

    Each file is read whole, so line numbers are exact; the text reader
    decompresses gzip by file extension.
    """
    files = (spark.read.option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).text(folder, wholetext=True))
    return _lines_of_files(files, folder)


def classify_ride_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and the nine typed ride fields to each line."""
    return parse_ride_csv(lines, "value")


def lines_with_status(classified: DataFrame, status: str) -> DataFrame:
    """The classified lines that have ``status``, for jobs that read the lines straight from their source.

    Catalyst moves a plain filter below the parser's projections and repeats the
    parser in it, which takes four times as long. It moves nothing past a row
    number, so here each line is parsed once and then tested, and so are filters on the result.
    """
    return (classified.withColumn("_row", F.monotonically_increasing_id())
            .where((F.col("_row") >= 0) & (F.col("status") == status)).drop("_row"))
