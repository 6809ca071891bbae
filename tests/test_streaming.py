"""Streaming jobs fed in several micro-batches, out of order, and resumed after a stop."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.helpers import as_bag
from tidewater.plans import publish, sales, series
from tidewater.sources.sinks import AppendLog
from tidewater.streaming import jobs as streams

PARTS = 4


def split_tables(tables, parts=PARTS, first=None):
    """Copy each raw table of the odd test set into a folder of ``parts`` shuffled files.

    With ``first`` only that many files are written, so a later call can add the rest.
    Returns the folder holding the tables.
    """
    base = tempfile.mkdtemp(prefix="tidewater-stream-")
    add_parts(base, tables, parts, 0, first if first is not None else parts)
    return base


def add_parts(base, tables, parts, start, stop):
    for name in tables:
        table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
        # a fixed shuffle: rows arrive in neither date nor report order
        order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % 104729)
        table = table.take(order)
        folder = os.path.join(base, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        size = -(-table.num_rows // parts)
        for p in range(start, stop):
            pq.write_table(table.slice(p * size, size), os.path.join(folder, f"part-{p:03d}.parquet"))


def odd_available():
    return os.path.isdir(data_dir("odd"))


pytestmark = pytest.mark.skipif(not odd_available(), reason="no odd tables")

STREAM_VS_BATCH = [
    (streams.case_stream_current, publish.case_series_current, ["case_daily"]),
    (streams.vaccine_stream_current, publish.vaccine_series_current, ["vaccine_daily"]),
    (streams.sales_stream_current, publish.sales_current_records, ["parcel_sale"]),
    (streams.sales_stream_dedup, sales.sales_dedup, ["parcel_sale"]),
    (streams.daily_totals_stream, series.daily_death_rate_by_date, ["case_daily"]),
    (streams.vacancy_flag_counts_stream, sales.vacancy_flag_counts, ["parcel_sale"]),
    (streams.death_text_stream_peak, series.peak_deaths_from_text, ["death_count_text"]),
    (streams.running_coverage_stream, series.running_vaccination_coverage, ["case_daily", "vaccine_daily"]),
    (streams.sales_stream_clean, sales.clean_sales, ["parcel_sale"]),
]


@pytest.mark.parametrize("stream_job,batch_job,tables", STREAM_VS_BATCH, ids=[s.__name__ for s, _, _ in STREAM_VS_BATCH])
def test_stream_in_batches_equals_batch_job(spark, scratch, stream_job, batch_job, tables):
    base = split_tables(tables)
    got = stream_job(spark, base, target=scratch, max_files_per_trigger=1)
    expected = batch_job(spark, data_dir("odd"))
    assert sorted(got.columns) == sorted(expected.columns)
    assert as_bag(got.select(*expected.columns).collect()) == as_bag(expected.collect())


@pytest.mark.parametrize(
    "stream_job,batch_job,tables",
    [STREAM_VS_BATCH[0], STREAM_VS_BATCH[4], STREAM_VS_BATCH[7], STREAM_VS_BATCH[8]],
    ids=["case_current", "daily_totals", "running_coverage", "sales_clean"],
)
def test_stream_resumes_after_stop(spark, scratch, stream_job, batch_job, tables):
    base = split_tables(tables, first=2)
    stream_job(spark, base, target=scratch, max_files_per_trigger=1)
    add_parts(base, tables, PARTS, 2, PARTS)
    got = stream_job(spark, base, target=scratch, max_files_per_trigger=1)
    expected = batch_job(spark, data_dir("odd"))
    assert as_bag(got.select(*expected.columns).collect()) == as_bag(expected.collect())


def test_death_text_stream_quarantines_unreadable_text(spark, scratch):
    base = split_tables(["death_count_text"])
    streams.death_text_stream_peak(spark, base, target=scratch, max_files_per_trigger=1)
    quarantined = streams.death_text_quarantine(spark, scratch)
    expected = series.death_text_invalid(spark, data_dir("odd"))
    assert as_bag(quarantined.select(*expected.columns).collect()) == as_bag(expected.collect())


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_sales_stream_clean_corrects_fills_as_better_donors_arrive(spark, scratch, compact_every):
    from tidewater.sources.tables import PARCEL_SALE, SCHEMAS

    def sale(uid, parcel, address):
        # made-up register rows for the test
        return (uid, parcel, "LAND", address, "2016-01-01", 1, "REF", "N", None, None, None, None, None, None)

    batches = [
        [sale(1, "P", None), sale(2, "P", "M ST, TOWN"), sale(9, None, None)],
        [sale(3, "P", "B ST, TOWN"), sale(4, "Q", None)],
        [sale(1, "P", "A ST, TOWN"), sale(5, "Q", "Z ST, TOWN"), sale(6, "P", "C ST, TOWN")],
    ]
    base = tempfile.mkdtemp(prefix="tidewater-stream-")
    folder = os.path.join(base, f"{PARCEL_SALE}.parquet")
    os.makedirs(folder)
    schema = pq.read_schema(os.path.join(data_dir("odd"), f"{PARCEL_SALE}.parquet"))
    seen = []
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))
        got = streams.sales_stream_clean(
            spark, base, target=scratch, max_files_per_trigger=1, compact_every=compact_every
        )
        seen.append(sorted((r.unique_id, r.address) for r in got.collect()))
    # id 1 first takes M ST, then the smaller B ST; its own reload (A ST) never fills it
    assert seen[0] == [(1, "M ST"), (2, "M ST"), (9, None)]
    assert seen[1] == [(1, "B ST"), (2, "M ST"), (3, "B ST"), (4, None), (9, None)]
    assert seen[2] == [(1, "A ST"), (1, "B ST"), (2, "M ST"), (3, "B ST"), (4, "Z ST"), (5, "Z ST"), (6, "C ST"), (9, None)]
    raw = spark.read.parquet(folder)
    expected = sales.clean_records(raw)
    assert as_bag(got.select(*expected.columns).collect()) == as_bag(expected.collect())
    # a record is stored again only while it lacks an address of its own
    stored = AppendLog(spark, f"{scratch}/versions").read("unique_id long, _version long")
    assert as_bag(stored.collect()) == as_bag(
        [(1, 0), (1, 1), (1, 2), (4, 1), (4, 2), *[(i, None) for i in (1, 2, 3, 5, 6, 9)]]
    )
