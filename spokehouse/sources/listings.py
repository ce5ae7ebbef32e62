"""Find monthly archives in bucket listings. Published names can have typos, so object keys are never inferred."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from spokehouse.rules import FILE_PREFIX

ARCHIVE_KEY = ["bucket_id", "object_key"]
MONTH_KEY = ["bucket_id", "month"]


def listed_objects(listings: DataFrame) -> DataFrame:
    """Extract every ``object_key`` verbatim from the listing pages."""
    keys = regexp_extract_all("body", lit("<Key>([^<]*)</Key>"), 1)
    return listings.select("bucket_id", explode(keys).alias("object_key"))


def filter_trip_archives(objects: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter to this network's zip archives for ``years`` and add a ``month`` column."""
    key = col("object_key")
    date_position = len(FILE_PREFIX) + 1
    in_years = key.substr(date_position, 4).isin([str(year) for year in years])
    archives = objects.filter(
        key.startswith(FILE_PREFIX) & key.endswith(".zip") & in_years
    )
    return archives.withColumn("month", key.substr(date_position, 6))


def landed_months(landed_files: DataFrame) -> DataFrame:
    """Return the bucket and month of each landed file, regardless of schema."""
    month = regexp_extract("file_path", rf"(?s)/{FILE_PREFIX}(.{{6}})\.csv\z", 1)
    return landed_files.select("bucket_id", month.alias("month"))


def pending_archives(
    listings: DataFrame, landed: DataFrame, years: Iterable[int]
) -> DataFrame:
    """Return the minimum object key and distinct key count for each listed bucket and month not in ``landed``."""
    months = (
        filter_trip_archives(listed_objects(listings), years)
        .groupBy(*MONTH_KEY)
        .agg(
            F.min("object_key").alias("object_key"),
            count_distinct("object_key").alias("listed_keys"),
        )
    )
    return months.join(landed, MONTH_KEY, "left_anti")
