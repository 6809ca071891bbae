"""Declared schemas of the four raw tables and how to read them.

Every read passes an explicit schema, so a file whose column types drift fails
loudly at scan time instead of silently changing results, and Spark skips schema
inference (a full footer scan on large inputs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CASE_DAILY = "case_daily"
DEATH_COUNT_TEXT = "death_count_text"
VACCINE_DAILY = "vaccine_daily"
PARCEL_SALE = "parcel_sale"

SCHEMAS: dict[str, T.StructType] = {
    # One reported row per location and day; continent NULL marks a published summary row.
    CASE_DAILY: T.StructType(
        [
            T.StructField("location", T.StringType()),
            T.StructField("continent", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("population", T.LongType()),
            T.StructField("total_cases", T.LongType()),
            T.StructField("new_cases", T.LongType()),
            T.StructField("total_deaths", T.LongType()),
            T.StructField("new_deaths", T.LongType()),
            T.StructField("reported_at", T.TimestampType()),
        ]
    ),
    # The cumulative death counter as it arrived in a text export.
    DEATH_COUNT_TEXT: T.StructType(
        [
            T.StructField("location", T.StringType()),
            T.StructField("continent", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("total_deaths", T.StringType()),
        ]
    ),
    # Daily vaccinations per location.
    VACCINE_DAILY: T.StructType(
        [
            T.StructField("location", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("new_vaccinations", T.LongType()),
            T.StructField("total_vaccinations", T.LongType()),
            T.StructField("reported_at", T.TimestampType()),
        ]
    ),
    # Property sale records as loaded from a county register.
    PARCEL_SALE: T.StructType(
        [
            T.StructField("unique_id", T.LongType()),
            T.StructField("parcel_id", T.StringType()),
            T.StructField("land_use", T.StringType()),
            T.StructField("property_address", T.StringType()),
            T.StructField("sale_date", T.StringType()),
            T.StructField("sale_price", T.LongType()),
            T.StructField("legal_reference", T.StringType()),
            T.StructField("sold_as_vacant", T.StringType()),
            T.StructField("owner_name", T.StringType()),
            T.StructField("owner_address", T.StringType()),
            T.StructField("acreage", T.DoubleType()),
            T.StructField("tax_district", T.StringType()),
            T.StructField("land_value", T.LongType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a file or a folder of files)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a raw table with its declared schema.

    The path is given as a one-alternative glob so that the file source accepts
    both a single Parquet file and a folder that new files keep arriving in.
    """
    base, _, leaf = table_path(base_dir, name).rpartition("/")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base}/{{{leaf}}}")
