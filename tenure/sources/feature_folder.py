"""The headerless interval-feature folder.

Layout: comma-separated text parts without a header, one line per member:
member id, then last, mean and spread of the renewal, suspension and
early-renewal series. Doubles are written at full precision, so a reload
gives back the same values. Ids come back as they were, with spaces at their
ends and also if empty; a missing value is written as ``\\N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenure import schemas

FOLDER_COLUMNS = [f.name for f in schemas.INTERVAL_FOLDER.fields]
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "nullValue": "\\N"}


def write_interval_folder(intervals: DataFrame, path: str) -> None:
    intervals.select(*FOLDER_COLUMNS).write.options(header=False, **EXACT_TEXT).csv(path)


def read_interval_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.INTERVAL_FOLDER).options(header=False, **EXACT_TEXT).csv(path)
