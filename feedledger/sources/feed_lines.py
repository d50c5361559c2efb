"""Feed files read line by line, so that bad lines can be told from good ones.

:func:`~feedledger.sources.csv_feeds.feed_reader` refuses a file set with any
fault.  Here every data line gets an outcome instead, and keeps its full text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.operators.dimensions import bounded_broadcast
from feedledger.sources.csv_feeds import CSV_OPTIONS, SOURCE_FILE, delivered_name, read_raw_feed
from feedledger.specs import string_schema_ddl

WRONG_HEADER = "WRONG_HEADER"
TOO_FEW_FIELDS = "TOO_FEW_FIELDS"
TOO_MANY_FIELDS = "TOO_MANY_FIELDS"
ACCEPTED = "ACCEPTED"

# Splits files into lines and drops each file's header, but leaves lines whole:
# without quotes, and with a separator that text doesn't hold.  A line that
# holds it nevertheless is found in ``whole``.
_WHOLE_LINES = CSV_OPTIONS | {"sep": "\u0001", "quote": "", "escape": "", "maxCharsPerColumn": "-1",
                              "columnNameOfCorruptRecord": "whole", "recursiveFileLookup": "true"}


def wrong_headers(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(file_path, header) of the files whose first line isn't exactly the declared names in order."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    numbered = lines.where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("file_path"), "value", F.monotonically_increasing_id().alias("line"))
    first = numbered.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    return first.where(F.replace(F.col("header"), F.lit('"'), F.lit("")) != F.lit(",".join(columns)))


def field_count(line: Column) -> Column:
    """Fields of a CSV line; commas between quotes don't separate."""
    bare = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def judged_lines(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every data line of a file set: (line, _source_file, outcome).

    The outcome is the first that applies of WRONG_HEADER, TOO_FEW_FIELDS,
    TOO_MANY_FIELDS and ACCEPTED.  Empty lines are no data lines.
    """
    lines = spark.read.schema("line string, whole string").options(**_WHOLE_LINES).csv(path).select(
        F.coalesce("whole", "line").alias("line"), F.col("_metadata.file_path").alias("file_path"),
        delivered_name(F.col("_metadata.file_path"), F.col("_metadata.file_name")).alias(SOURCE_FILE))
    wrong = bounded_broadcast(wrong_headers(spark, path, columns))
    fields = field_count(F.col("line"))
    outcome = (F.when(F.col("header").isNotNull(), WRONG_HEADER).when(fields < len(columns), TOO_FEW_FIELDS)
               .when(fields > len(columns), TOO_MANY_FIELDS).otherwise(ACCEPTED))
    return lines.join(wrong, "file_path", "left").select("line", SOURCE_FILE, outcome.alias("outcome"))


def accepted_rows(judged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The accepted lines as feed rows of nullable strings."""
    fields = F.from_csv("line", string_schema_ddl(columns), CSV_OPTIONS)
    return judged.where(F.col("outcome") == ACCEPTED).select(fields.alias("feed"), SOURCE_FILE).select("feed.*", SOURCE_FILE)


def read_checked_feed(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """:func:`read_raw_feed` after a check of every header, case included, whatever the session's settings."""
    wrong = wrong_headers(spark, path, columns).first()
    if wrong is not None:
        raise ValueError(f"{wrong.file_path} has the header {wrong.header!r}")
    return read_raw_feed(spark, path, columns)
