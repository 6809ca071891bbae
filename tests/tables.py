"""Writes small made-up raw tables, so that a test states only the columns it is about."""

from __future__ import annotations

from datetime import date, datetime

from tidewater.sources.tables import SCHEMAS

REPORTED = datetime(2021, 3, 1)


def day(n: int) -> date:
    """Days are counted from the start of 2021."""
    return date.fromordinal(date(2021, 1, 1).toordinal() + n - 1)


def write_table(spark, base_dir: str, name: str, rows: list[dict], **defaults) -> None:
    """Write ``rows`` as table ``name``; columns that a row leaves out take ``defaults``, else NULL."""
    schema = SCHEMAS[name]
    values = [tuple((defaults | r).get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(values, schema).write.parquet(f"{base_dir}/{name}.parquet")


def write_series(spark, base_dir: str, cases: list[dict], doses: list[dict] = ()) -> None:
    write_table(spark, base_dir, "case_daily", cases, continent="Land", population=100, reported_at=REPORTED)
    write_table(spark, base_dir, "vaccine_daily", list(doses), reported_at=REPORTED)


def write_sales(spark, base_dir: str, sales: list[dict]) -> None:
    numbered = [{"unique_id": i, "legal_reference": str(i)} | s for i, s in enumerate(sales, 1)]
    write_table(
        spark, base_dir, "parcel_sale", numbered, parcel_id="p", land_use="HOME", sale_date="2015-01-01", loaded_at=REPORTED
    )
