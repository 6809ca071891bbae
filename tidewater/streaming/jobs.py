"""Streaming jobs: current tables, running aggregates and incremental cleaning.

Each ``*_stream_*`` function starts its query, processes everything available
(``availableNow``), waits for it to finish and returns the resulting table. Run
it again later, with the same ``target``, to apply rows that arrived since: the
checkpoint in ``target`` says where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.rates import percent
from tidewater.functions.text import is_invalid_integer_text
from tidewater.operators import cleaning as cl
from tidewater.operators import duplicates as dup
from tidewater.operators import relational as rel
from tidewater.operators import series as ser
from tidewater.operators.versions import keep_greatest
from tidewater.plans import publish
from tidewater.plans.sales import CLEAN_COLUMNS, SALE_COLUMNS, clean_filled_records, clean_records
from tidewater.sources.sinks import SEQUENCE, AppendLog, SnapshotTable, fresh_dir
from tidewater.sources.tables import (
    CASE_DAILY,
    DEATH_COUNT_TEXT,
    PARCEL_SALE,
    SCHEMAS,
    VACCINE_DAILY,
    stream_table,
)


# Hash buckets of parcel_id for tables rewritten per parcel; all records of a parcel share one.
PARCEL_BUCKETS = 64
# Hash buckets of location for per-location results; a batch rewrites only the buckets it touches.
LOCATION_BUCKETS = 64


def parcel_bucket(buckets: int = PARCEL_BUCKETS):
    """Partition number of a sale record: a hash bucket of its parcel."""
    return F.pmod(F.xxhash64("parcel_id"), F.lit(buckets))


def location_bucket(buckets: int = LOCATION_BUCKETS):
    """Partition number of a per-location row: a hash bucket of its location."""
    return F.pmod(F.xxhash64("location"), F.lit(buckets))


def run_available(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply every available micro-batch of ``stream`` with ``apply_batch`` and stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _upsert(stream: DataFrame, table: SnapshotTable) -> DataFrame:
    """Merge every available micro-batch of ``stream`` into ``table`` and return the table."""
    run_available(stream, table.merge, table.checkpoint)
    return table.read()


def case_stream_current(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current case table up to date from case rows arriving as a stream."""
    table = publish.current_case_table(spark, target or fresh_dir(spark, "case_stream_current"))
    return _upsert(stream_table(spark, base_dir, CASE_DAILY, max_files_per_trigger), table)


def vaccine_stream_current(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current vaccination table up to date, one row per location and day."""
    table = publish.current_vaccine_table(spark, target or fresh_dir(spark, "vaccine_stream_current"))
    return _upsert(stream_table(spark, base_dir, VACCINE_DAILY, max_files_per_trigger), table)


def sales_stream_current(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply sale record loads as upserts by record id; an older load never overwrites a newer one."""
    table = publish.current_sales_table(spark, target or fresh_dir(spark, "sales_stream_current"))
    return _upsert(stream_table(spark, base_dir, PARCEL_SALE, max_files_per_trigger), table)


def sales_stream_dedup(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep one record per wide-key value as records stream in: the lowest id wins, even if it arrives later."""
    table = SnapshotTable(
        spark,
        target or fresh_dir(spark, "sales_stream_dedup"),
        lambda df: dup.delete_duplicates(df, dup.WIDE_KEY),
        SALE_COLUMNS,
        partition=parcel_bucket(),
    )
    return _upsert(stream_table(spark, base_dir, PARCEL_SALE, max_files_per_trigger), table)


def _latest_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine rule for update-mode aggregates: the newest emitted value of a key replaces older ones."""
    return lambda df: keep_greatest(df, keys, [SEQUENCE])


def daily_totals_stream(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-date sums of new cases and deaths, updated as case rows (late ones included) stream in.

    A streaming aggregation without a watermark: state keeps every date, so a row
    arriving months late still updates its date. Each micro-batch emits only the
    dates it changed, which replace their earlier values in the result table.
    """
    table = SnapshotTable(
        spark,
        target or fresh_dir(spark, "daily_totals_stream"),
        _latest_per_key(["date"]),
        ["date", "daily_cases", "daily_deaths"],
        partition=publish.month_of("date"),
    )
    sums = (
        rel.leaf_rows(stream_table(spark, base_dir, CASE_DAILY, max_files_per_trigger))
        .groupBy("date")
        .agg(F.sum("new_cases").cast("long").alias("daily_cases"), F.sum("new_deaths").cast("long").alias("daily_deaths"))
    )
    run_available(sums, table.merge, table.checkpoint, output_mode="update")
    return table.read().withColumn("death_percentage_daily", percent("daily_deaths", "daily_cases"))


def vacancy_flag_counts_stream(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distribution of the vacancy flag, maintained as sale records stream in."""
    table = SnapshotTable(
        spark,
        target or fresh_dir(spark, "vacancy_flag_counts_stream"),
        _latest_per_key(["sold_as_vacant"]),
        ["sold_as_vacant", "value_count"],
    )
    counts = cl.value_counts(stream_table(spark, base_dir, PARCEL_SALE, max_files_per_trigger), "sold_as_vacant")
    run_available(counts, table.merge, table.checkpoint, output_mode="update")
    return table.read()


def death_text_stream_peak(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-location numeric peak of the text death counter, maintained as text rows stream in.

    Unreadable texts never stop the stream: each micro-batch sets them aside in a
    quarantine log beside the result, and they count as missing.
    """
    root = target or fresh_dir(spark, "death_text_stream_peak")
    quarantine = AppendLog(spark, f"{root}/quarantine")
    table = SnapshotTable(
        spark,
        root,
        lambda df: df.groupBy("location").agg(F.max("total_death_count").alias("total_death_count")),
        ["location", "total_death_count"],
        partition=location_bucket(),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        quarantine.append(batch.where(is_invalid_integer_text("total_deaths")), batch_id)
        table.merge(ser.peak_from_text(batch), batch_id)

    run_available(stream_table(spark, base_dir, DEATH_COUNT_TEXT, max_files_per_trigger), apply, table.checkpoint)
    return table.read()


def death_text_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Unreadable death counter texts set aside by ``death_text_stream_peak`` at ``target``."""
    return AppendLog(spark, f"{target}/quarantine").read(SCHEMAS[DEATH_COUNT_TEXT])


# Columns of a matched (case row, vaccine row) pair kept by the running coverage stream.
_PAIR_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations"]


def running_coverage_stream(
    spark: SparkSession, base_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running vaccination coverage maintained as case and vaccination rows stream in.

    A stream-stream inner join matches leaf case rows with vaccination rows on
    (location, date) whichever side arrives first; both sides stay in join state
    because rows may arrive arbitrarily late. Matched pairs are appended to a log
    per micro-batch, and the running totals are computed over all pairs, so a
    late pair changes the totals of later dates.
    """
    root = target or fresh_dir(spark, "running_coverage_stream")
    pairs = AppendLog(spark, f"{root}/pairs")
    c = rel.leaf_rows(stream_table(spark, base_dir, CASE_DAILY, max_files_per_trigger)).select(
        "location", "date", "continent", "population"
    )
    v = stream_table(spark, base_dir, VACCINE_DAILY, max_files_per_trigger).select(
        "location", "date", "new_vaccinations"
    )
    matched = c.join(v, ["location", "date"], "inner").select(*_PAIR_COLUMNS)
    run_available(matched, lambda batch, batch_id: pairs.append(batch, batch_id), f"{root}/_progress")
    all_pairs = pairs.read("continent string, location string, date date, population long, new_vaccinations long")
    return ser.running_coverage(all_pairs)


# Identity of an arrived record: the micro-batch that brought it and its position in that batch.
_ARRIVAL = ["_batch", "_pos"]
_VERSION = "_version"
# Batches of new versions after which the streamed clean table is rewritten as one compacted table.
COMPACT_EVERY = 16


def sales_stream_clean(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Clean sale records as they stream in, into a table equal to the batch cleaning result.

    Every cleaning step but address filling looks at one record alone, and a
    filled address depends only on the two best donors of the record's parcel.
    So the job keeps, instead of the records, a donor table of at most two rows
    per parcel, and a log of the records that lack an address. Per micro-batch:

    * the batch is read once and checkpointed; each record gets an identity
      (batch, position), which the checkpoint fixes for every use;
    * the batch's addresses are merged into the donor table, rewriting only the
      parcel buckets they touch; if older records still lack an address, the parcels
      whose best donors changed are found by comparing their summaries before and after;
    * the batch's address-less records, plus the logged ones of those changed
      parcels, are cleaned with the new donors and appended as new versions of
      their identities. All other records are final: they are cleaned and
      appended once, without an identity.

    The table is the final records and the newest version of every identity, compacted
    into one table every ``compact_every`` batches. A record without an address is written
    again only when a better donor for it arrives, so a hot parcel costs its address-less
    records per change, not a rewrite of the parcel. Unreadable sale dates are quarantined
    and kept with a NULL date.
    """
    root = target or fresh_dir(spark, "sales_stream_clean")
    quarantine = AppendLog(spark, f"{root}/quarantine")
    gaps = AppendLog(spark, f"{root}/gaps", partition=parcel_bucket())
    versions = AppendLog(spark, f"{root}/versions", partition=_finality())
    donors = SnapshotTable(
        spark, f"{root}/donors", cl.best_donors, ["parcel_id", "unique_id", "_value"], partition=parcel_bucket()
    )
    raw_empty = spark.createDataFrame([], SCHEMAS[PARCEL_SALE])
    arrival_schema = raw_empty.withColumns({c: F.lit(0).cast("long") for c in _ARRIVAL}).schema
    lacks_address = F.col("property_address").isNull() & F.col("parcel_id").isNotNull()

    def buckets_of(df: DataFrame) -> list[int]:
        # at most PARCEL_BUCKETS values reach the driver
        return [r[0] for r in df.select(parcel_bucket()).distinct().collect()]

    def summaries(before: int, parts: list[int]) -> DataFrame:
        table = donors.read(before=before, parts=parts)
        empty = spark.createDataFrame([], "parcel_id string, unique_id long, _value string")
        return cl.donor_summary(table if table is not None else empty)

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumns(
            {"_batch": F.lit(batch_id).cast("long"), "_pos": F.monotonically_increasing_id()}
        ).checkpoint()
        quarantine.append(cl.unreadable_dates(arrived.select(*SALE_COLUMNS)), batch_id)
        gaps.append(arrived.where(lacks_address), batch_id)

        offered = cl.donor_values(arrived)
        donors.merge(offered, batch_id)
        to_fill = gaps.read(arrival_schema, since=batch_id, up_to=batch_id)
        if gaps.attempts(up_to=batch_id - 1):
            touched = offered.select("parcel_id").distinct()
            touched_buckets = buckets_of(touched)
            before = summaries(batch_id, touched_buckets).join(touched, "parcel_id", "left_semi")
            after = summaries(batch_id + 1, touched_buckets).join(touched, "parcel_id", "left_semi")
            changed_parcels = after.subtract(before).select("parcel_id")
            refill = gaps.read(arrival_schema, up_to=batch_id - 1, parts=buckets_of(changed_parcels))
            to_fill = to_fill.unionByName(refill.join(changed_parcels, "parcel_id", "left_semi"))
        filled = clean_records(to_fill, donors=summaries(batch_id + 1, buckets_of(to_fill)), keep=_ARRIVAL)
        final = clean_filled_records(arrived.where(~lacks_address))
        cleaned = filled.withColumn(_VERSION, F.lit(batch_id).cast("long")).unionByName(final, allowMissingColumns=True)
        versions.append(cleaned, batch_id)

    run_available(stream_table(spark, base_dir, PARCEL_SALE, max_files_per_trigger), apply, f"{root}/_progress")
    cleaned_schema = clean_filled_records(raw_empty).withColumns({c: F.lit(0).cast("long") for c in [*_ARRIVAL, _VERSION]}).schema
    latest = compacted_versions(spark, f"{root}/compacted", versions, cleaned_schema, compact_every)
    return latest.select(*CLEAN_COLUMNS)


def _finality() -> Column:
    """Partition number of a cleaned record: 1 if it is final, 0 if a newer version of it may follow."""
    return F.col(_VERSION).isNull().cast("long")


def compacted_versions(
    spark: SparkSession, root: str, versions: AppendLog, schema, every: int = COMPACT_EVERY
) -> DataFrame:
    """Final records and the newest version of every other, from the last compacted table plus the rows after it.

    Only records that may have several versions are compared with each other.
    Once ``every`` batches of versions have gathered since the last compaction,
    the result is written to a new compacted table (never over an old one) and
    its sequence is logged, so later reads take that table and only the newer
    versions, instead of every version ever written.
    """
    compactions = AppendLog(spark, root, partition=_finality())
    done = compactions.last_sequence()

    def rows(part: int) -> DataFrame:
        newer = versions.read(schema, since=None if done is None else done + 1, parts=[part])
        return newer if done is None else compactions.read(schema, since=done, parts=[part]).unionByName(newer)

    latest = rows(1).unionByName(keep_greatest(rows(0), _ARRIVAL, [_VERSION]))
    last = versions.last_sequence()
    if last is not None and last - (done if done is not None else -1) >= every:
        compactions.append(latest, last)
        return compactions.read(schema, since=last)
    return latest
