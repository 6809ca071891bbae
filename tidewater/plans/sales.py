"""Cleaning of property-sale records: dates, address filling, splitting, recoding, duplicates.

Each job reads the raw ``parcel_sale`` table from ``base_dir``. A ``*_SQL``
constant after a job states the same result in portable SQL over a view named
``parcel_sale``; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning as cl
from tidewater.operators import duplicates as dup
from tidewater.operators import history
from tidewater.operators import relational as rel
from tidewater.operators.versions import keep_greatest
from tidewater.sources.sinks import fresh_dir, write_new_table
from tidewater.sources.tables import PARCEL_SALE, SCHEMAS, read_table

log = logging.getLogger(__name__)

SALE_COLUMNS = [f.name for f in SCHEMAS[PARCEL_SALE].fields]
# Columns replaced by their split or cleaned forms and dropped from the cleaned table.
REPLACED_COLUMNS = ["owner_address", "tax_district", "property_address"]
CLEAN_COLUMNS = [
    "unique_id",
    "parcel_id",
    "land_use",
    "sale_date",
    "sale_price",
    "legal_reference",
    "sold_as_vacant",
    "owner_name",
    "acreage",
    "land_value",
    "loaded_at",
    "address",
    "city",
    "owner_split_address",
    "owner_split_city",
    "owner_split_state",
]


def sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PARCEL_SALE)


# --- audits and previews --------------------------------------------------------------


def sales_missing_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale records whose property address is missing (NULL; blank text is present)."""
    return rel.missing_rows(sales(spark, base_dir), "property_address")


SALES_MISSING_ADDRESS_SQL = "SELECT * FROM parcel_sale WHERE property_address IS NULL"


def sales_by_parcel(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sale records ordered by parcel, so repeat sales and duplicates sit together."""
    return sales(spark, base_dir).orderBy(F.col("parcel_id").asc_nulls_first(), "unique_id", "loaded_at")


SALES_BY_PARCEL_SQL = "SELECT * FROM parcel_sale"


def address_fill_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record lacking an address paired with every other record of its parcel."""
    return cl.peer_candidates(sales(spark, base_dir))


ADDRESS_FILL_CANDIDATES_SQL = """
SELECT a.parcel_id AS a_parcel_id, a.property_address AS a_property_address,
       b.parcel_id AS b_parcel_id, b.property_address AS b_property_address,
       COALESCE(a.property_address, b.property_address) AS proposed_address
FROM parcel_sale a JOIN parcel_sale b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL
"""


def sales_address_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record, a missing address filled from another record of the same parcel."""
    return cl.fill_from_peers(sales(spark, base_dir))


# The smallest address among other records (different id) of the same parcel.
_FILLED_SQL = """
SELECT s.* REPLACE (
  COALESCE(s.property_address,
    CASE WHEN s.parcel_id IS NOT NULL THEN (
      SELECT MIN(d.property_address) FROM parcel_sale d
      WHERE d.parcel_id = s.parcel_id AND d.unique_id <> s.unique_id) END) AS property_address)
FROM parcel_sale s
"""
SALES_ADDRESS_FILLED_SQL = _FILLED_SQL


def sales_address_fill_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: records, addresses missing before filling, still missing after, and filled.

    The before-state is carried through the fill as a flag, so a single
    aggregation over the filled rows yields all counts.
    """
    raw = sales(spark, base_dir).withColumn("_was_missing", F.col("property_address").isNull())
    filled = cl.fill_from_peers(raw)
    counts = filled.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if("_was_missing").cast("long").alias("missing_before"),
        F.count_if(F.col("property_address").isNull()).cast("long").alias("missing_after"),
    )
    return counts.withColumn("filled", F.col("missing_before") - F.col("missing_after"))


SALES_ADDRESS_FILL_AUDIT_SQL = f"""
WITH f AS ({_FILLED_SQL})
SELECT (SELECT COUNT(*) FROM parcel_sale) AS total_rows,
       (SELECT COUNT(*) FROM parcel_sale WHERE property_address IS NULL) AS missing_before,
       (SELECT COUNT(*) FROM f WHERE property_address IS NULL) AS missing_after,
       (SELECT COUNT(*) FROM parcel_sale WHERE property_address IS NULL)
         - (SELECT COUNT(*) FROM f WHERE property_address IS NULL) AS filled
"""


def sales_unfillable_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose address is missing and that filling cannot repair.

    Either the parcel is unknown or no other record of the parcel holds an
    address. These need a source outside the register.
    """
    filled = cl.fill_from_peers(sales(spark, base_dir))
    return rel.missing_rows(filled, "property_address")


SALES_UNFILLABLE_ADDRESSES_SQL = f"SELECT * FROM ({_FILLED_SQL}) WHERE property_address IS NULL"


# --- dates ----------------------------------------------------------------------------


def sale_date_standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale date text beside its date-only value (NULL when unreadable)."""
    df = sales(spark, base_dir).select("unique_id", "sale_date")
    return cl.standardize_date(df, "sale_date", out="sale_day")


# English month names in calendar order, for "Month D, YYYY" dates.
_MONTHS_SQL = (
    "['january','february','march','april','may','june','july','august','september','october','november','december']"
)
SALE_DAY_SQL = f"""(CASE
  WHEN regexp_full_match(trim(sale_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?)?')
    THEN TRY_CAST(substr(trim(sale_date), 1, 10) AS DATE)
  WHEN regexp_full_match(trim(sale_date), '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')
       AND list_position({_MONTHS_SQL}, lower(regexp_extract(trim(sale_date), '^([A-Za-z]+)', 1))) > 0
    THEN TRY_CAST(printf('%s-%02d-%02d',
      regexp_extract(trim(sale_date), '([0-9]{{4}})$', 1),
      list_position({_MONTHS_SQL}, lower(regexp_extract(trim(sale_date), '^([A-Za-z]+)', 1))),
      CAST(regexp_extract(trim(sale_date), ' ([0-9]{{1,2}}),', 1) AS INTEGER)) AS DATE)
END)"""

SALE_DATE_STANDARDIZED_SQL = f"SELECT unique_id, sale_date, {SALE_DAY_SQL} AS sale_day FROM parcel_sale"


def quarantine_unreadable_dates(
    spark: SparkSession, base_dir: str, target: str | None = None
) -> tuple[DataFrame, int]:
    """Write sale records with an unreadable date to a new quarantine table; return it and its size."""
    target = target or fresh_dir(spark, "sale_date_quarantine")
    table = write_new_table(cl.unreadable_dates(sales(spark, base_dir)), target)
    count = table.count()
    log.info("quarantined %d sale records with an unreadable date to %s", count, target)
    return table, count


def sale_date_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale records whose date cannot be read, set aside in a quarantine table instead of failing the job."""
    return quarantine_unreadable_dates(spark, base_dir)[0]


SALE_DATE_QUARANTINE_SQL = f"SELECT * FROM parcel_sale WHERE {SALE_DAY_SQL} IS NULL"


# --- splitting and recoding -------------------------------------------------------------


def property_address_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored property address split at its first comma, with the comma's position."""
    df = sales(spark, base_dir).select("unique_id", "property_address")
    return cl.split_property_address(df, position="comma_position")


PROPERTY_ADDRESS_SPLIT_SQL = """
SELECT unique_id, property_address, CAST(instr(property_address, ',') AS INTEGER) AS comma_position,
  CASE WHEN instr(property_address, ',') > 0 THEN substr(property_address, 1, instr(property_address, ',') - 1) END AS address,
  CASE WHEN instr(property_address, ',') > 0 THEN substr(property_address, instr(property_address, ',') + 1) END AS city
FROM parcel_sale
"""


def owner_address_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each owner address split into street, city and state, counting parts from the right."""
    df = sales(spark, base_dir).select("unique_id", "owner_address")
    return cl.split_owner_address(df)


_OWNER_PARTS_SQL = "string_split_regex(owner_address, '[,.]')"
OWNER_ADDRESS_SPLIT_SQL = f"""
SELECT unique_id, owner_address,
  CASE WHEN len({_OWNER_PARTS_SQL}) <= 4 THEN NULLIF({_OWNER_PARTS_SQL}[-3], '') END AS owner_split_address,
  CASE WHEN len({_OWNER_PARTS_SQL}) <= 4 THEN NULLIF({_OWNER_PARTS_SQL}[-2], '') END AS owner_split_city,
  CASE WHEN len({_OWNER_PARTS_SQL}) <= 4 THEN NULLIF({_OWNER_PARTS_SQL}[-1], '') END AS owner_split_state
FROM parcel_sale
"""


def vacancy_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each stored vacancy flag occurs, least frequent first (NULL group counts 0)."""
    return cl.value_counts(sales(spark, base_dir), "sold_as_vacant").orderBy("value_count")


VACANCY_FLAG_COUNTS_SQL = """
SELECT sold_as_vacant, COUNT(sold_as_vacant) AS value_count FROM parcel_sale GROUP BY sold_as_vacant
"""


def vacancy_flag_recode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vacancy flag beside its recoded value (Y -> Yes, N -> No, others unchanged)."""
    df = sales(spark, base_dir).select("unique_id", "sold_as_vacant")
    return rel.sort_spread(cl.recode_values(df, out="sold_as_vacant_recoded"), "sold_as_vacant")


_RECODE_SQL = """CASE WHEN lower(rtrim(sold_as_vacant, ' ')) = 'y' THEN 'Yes'
     WHEN lower(rtrim(sold_as_vacant, ' ')) = 'n' THEN 'No' ELSE sold_as_vacant END"""
VACANCY_FLAG_RECODE_SQL = f"SELECT unique_id, sold_as_vacant, {_RECODE_SQL} AS sold_as_vacant_recoded FROM parcel_sale"


# --- duplicates -------------------------------------------------------------------------


def sales_duplicate_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record numbered within its narrow-key group, lowest id first."""
    return dup.number_duplicates(sales(spark, base_dir), dup.NARROW_KEY)


_NARROW_SQL = "parcel_id, property_address, sale_price, sale_date, legal_reference"
_WIDE_SQL = _NARROW_SQL + ", owner_name, owner_address, acreage, tax_district, land_value"
SALES_DUPLICATE_NUMBERS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY {_NARROW_SQL} ORDER BY unique_id, loaded_at) AS row_num FROM parcel_sale
"""


def sales_duplicate_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record after the first within its wide-key group, with its number."""
    return dup.list_duplicates(sales(spark, base_dir), dup.WIDE_KEY)


_WIDE_NUMBERED_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY {_WIDE_SQL} ORDER BY unique_id, loaded_at) AS row_num FROM parcel_sale
"""
SALES_DUPLICATE_LIST_SQL = f"SELECT * FROM ({_WIDE_NUMBERED_SQL}) WHERE row_num > 1"


def sales_duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: how many records removing wide-key duplicates would delete."""
    return dup.count_duplicates(sales(spark, base_dir), dup.WIDE_KEY)


SALES_DUPLICATE_COUNT_SQL = f"SELECT COUNT(*) AS number_of_duplicates FROM ({_WIDE_NUMBERED_SQL}) WHERE row_num > 1"


def sales_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per wide-key value: the lowest id, then the earliest load."""
    return dup.delete_duplicates(sales(spark, base_dir), dup.WIDE_KEY)


SALES_DEDUP_SQL = f"SELECT * EXCLUDE (row_num) FROM ({_WIDE_NUMBERED_SQL}) WHERE row_num = 1"


def sales_current_records_frame(raw: DataFrame) -> DataFrame:
    """The most recently loaded version of each record id."""
    return keep_greatest(raw, ["unique_id"], ["loaded_at"])


SALES_CURRENT_RECORDS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) AS rn FROM parcel_sale) WHERE rn = 1
"""


# --- the whole cleaning job ---------------------------------------------------------------


def clean_records(
    raw: DataFrame, deduplicate: bool = False, donors: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The cleaning job as one lazy plan, in the order each step depends on.

    Fill the property address from peers, convert the sale date, optionally
    remove wide-key duplicates on those cleaned values, split both addresses,
    recode the vacancy flag and drop the replaced columns. ``donors`` (a
    ``donor_summary`` per parcel) fills from a donor table kept elsewhere
    instead of from the peers within ``raw``; ``keep`` names extra columns of
    ``raw`` carried to the output.
    """
    df = cl.fill_from_peers(raw) if donors is None else cl.fill_from_donors(raw, donors)
    return clean_filled_records(df, deduplicate, keep)


def clean_filled_records(df: DataFrame, deduplicate: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """The steps of ``clean_records`` after address filling, for records that need none."""
    df = cl.standardize_date(df, "sale_date")
    if deduplicate:
        df = dup.delete_duplicates(df, dup.WIDE_KEY)
    df = cl.split_property_address(df)
    df = cl.split_owner_address(df)
    df = cl.recode_values(df, "sold_as_vacant")
    return rel.drop_columns(df, REPLACED_COLUMNS).select(*CLEAN_COLUMNS, *keep)


def run_cleaning_job(
    spark: SparkSession, base_dir: str, deduplicate: bool = False, target: str | None = None
) -> tuple[DataFrame, dict[str, int | str]]:
    """Run the cleaning job end to end and return (cleaned table, report).

    Rows with an unreadable sale date are written to a quarantine table next to
    the output and kept in the output with a NULL date. The cleaned table is
    written to a new folder, never over the input. Without deduplication the
    output must have exactly the input's row count; the job fails otherwise.
    The report (row counts, quarantined rows, duplicates removed) is written as a
    one-row table beside the output and logged.
    """
    target = target or fresh_dir(spark, "clean_sales_dedup" if deduplicate else "clean_sales")
    raw = sales(spark, base_dir)
    quarantined = write_new_table(cl.unreadable_dates(raw), f"{target}/quarantine")
    cleaned = write_new_table(clean_records(raw, deduplicate), f"{target}/table")
    input_rows = raw.count()
    output_rows = cleaned.count()
    report = {
        "deduplicated": deduplicate,
        "input_rows": input_rows,
        "output_rows": output_rows,
        "quarantined_rows": quarantined.count(),
        "duplicates_removed": input_rows - output_rows,
        "table": f"{target}/table",
        "quarantine": f"{target}/quarantine",
        "report": f"{target}/report",
    }
    if not deduplicate and output_rows != input_rows:
        raise RuntimeError(f"cleaning changed the row count: {input_rows} in, {output_rows} out")
    spark.createDataFrame([report]).coalesce(1).write.mode("errorifexists").json(report["report"])
    log.info("cleaning job report: %s", report)
    return cleaned, report


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole cleaning job, written as a new table; one output row per input row."""
    return run_cleaning_job(spark, base_dir, deduplicate=False)[0]


def clean_sales_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole cleaning job with wide-key duplicates removed after filling and date conversion."""
    return run_cleaning_job(spark, base_dir, deduplicate=True)[0]


def sales_duplicate_count_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: how many records the cleaning job's duplicate removal deletes."""
    df = cl.standardize_date(cl.fill_from_peers(sales(spark, base_dir)), "sale_date")
    return dup.count_duplicates(df, dup.WIDE_KEY)


CLEANED_KEYS_SQL = f"""
SELECT * REPLACE ({SALE_DAY_SQL} AS sale_date) FROM ({_FILLED_SQL})
"""
SALES_DUPLICATE_COUNT_CLEANED_SQL = f"""
SELECT CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {_WIDE_SQL} FROM ({CLEANED_KEYS_SQL}))) AS BIGINT)
  AS number_of_duplicates
FROM parcel_sale
"""

_CLEAN_SELECT_SQL = f"""
SELECT unique_id, parcel_id, land_use, sale_date, sale_price, legal_reference, {_RECODE_SQL} AS sold_as_vacant,
  owner_name, acreage, land_value, loaded_at,
  CASE WHEN instr(property_address, ',') > 0 THEN substr(property_address, 1, instr(property_address, ',') - 1) END AS address,
  CASE WHEN instr(property_address, ',') > 0 THEN substr(property_address, instr(property_address, ',') + 1) END AS city,
  CASE WHEN len({_OWNER_PARTS_SQL}) <= 4 THEN NULLIF({_OWNER_PARTS_SQL}[-3], '') END AS owner_split_address,
  CASE WHEN len({_OWNER_PARTS_SQL}) <= 4 THEN NULLIF({_OWNER_PARTS_SQL}[-2], '') END AS owner_split_city,
  CASE WHEN len({_OWNER_PARTS_SQL}) <= 4 THEN NULLIF({_OWNER_PARTS_SQL}[-1], '') END AS owner_split_state
FROM ({{source}})
"""
CLEAN_SALES_SQL = _CLEAN_SELECT_SQL.format(source=CLEANED_KEYS_SQL)
CLEAN_SALES_DEDUP_SQL = _CLEAN_SELECT_SQL.format(
    source=f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_WIDE_SQL} ORDER BY unique_id, loaded_at) AS rn
  FROM ({CLEANED_KEYS_SQL})) WHERE rn = 1"""
)


# --- reports over cleaned records --------------------------------------------------------

CLEANING_RUN_SCHEMA = (
    "deduplicated boolean, input_rows long, output_rows long, quarantined_rows long, duplicates_removed long"
)


def sales_clean_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A table of cleaning runs: one row per run with its input, output, quarantined and removed-duplicate counts.

    Runs the cleaning job without and with duplicate removal. Each run writes its
    own one-row report beside its output; the reports are read back from there,
    so the table shows what the runs recorded.
    """
    paths = [run_cleaning_job(spark, base_dir, deduplicate=d)[1]["report"] for d in (False, True)]
    reports = spark.read.schema(CLEANING_RUN_SCHEMA).json(paths)
    return reports.select(*[f.split()[0] for f in CLEANING_RUN_SCHEMA.split(", ")])


SALES_CLEAN_QUARANTINE_REPORT_SQL = f"""
WITH n AS (SELECT CAST(COUNT(*) AS BIGINT) AS rows FROM parcel_sale),
q AS (SELECT CAST(COUNT(*) AS BIGINT) AS rows FROM parcel_sale WHERE {SALE_DAY_SQL} IS NULL),
d AS ({SALES_DUPLICATE_COUNT_CLEANED_SQL})
SELECT false AS deduplicated, n.rows AS input_rows, n.rows AS output_rows, q.rows AS quarantined_rows,
       CAST(0 AS BIGINT) AS duplicates_removed FROM n, q
UNION ALL
SELECT true, n.rows, n.rows - d.number_of_duplicates, q.rows, d.number_of_duplicates FROM n, q, d
"""


def sale_history(cleaned: DataFrame) -> DataFrame:
    """Per parcel, each sale in date order with the price change and days since the parcel's previous sale.

    Sales whose date could not be read follow the dated ones, ordered by record
    id; a record without a parcel id has no history (no sale number, no previous
    sale). The previous sale is found without a per-parcel window, so a parcel
    holding a large share of all records does not land in one task.
    """
    rows = cleaned.select("parcel_id", "unique_id", "sale_date", "sale_price").withColumn(
        "_undated", F.col("sale_date").isNull()
    )
    linked = history.with_previous(
        rows, ["parcel_id"], ["_undated", "sale_date", "unique_id"], ["sale_date", "sale_price"], "sale_number"
    )
    return linked.select(
        "parcel_id",
        "unique_id",
        "sale_date",
        "sale_price",
        "sale_number",
        "previous_sale_date",
        "previous_sale_price",
        (F.col("sale_price") - F.col("previous_sale_price")).alias("price_change"),
        F.datediff("sale_date", "previous_sale_date").alias("days_since_previous_sale"),
    )


def parcel_sale_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale history per parcel on cleaned records.

    Cleaned records are the newest load of each record id, put through the
    cleaning job with wide-key duplicate removal, so reloads and duplicate
    entries do not appear as repeat sales at an unchanged price.
    """
    return sale_history(clean_records(sales_current_records_frame(sales(spark, base_dir)), deduplicate=True))


PARCEL_SALE_HISTORY_SQL = f"""
WITH current_sale AS ({SALES_CURRENT_RECORDS_SQL}),
cleaned AS ({CLEAN_SALES_DEDUP_SQL.replace("FROM parcel_sale", "FROM current_sale")}),
ordered AS (
  SELECT parcel_id, unique_id, sale_date, sale_price,
    CASE WHEN parcel_id IS NOT NULL THEN row_number() OVER w END AS sale_number,
    CASE WHEN parcel_id IS NOT NULL THEN lag(sale_date) OVER w END AS previous_sale_date,
    CASE WHEN parcel_id IS NOT NULL THEN lag(sale_price) OVER w END AS previous_sale_price
  FROM cleaned
  WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date IS NULL, sale_date, unique_id))
SELECT *, sale_price - previous_sale_price AS price_change,
       CAST(datediff('day', previous_sale_date, sale_date) AS INTEGER) AS days_since_previous_sale
FROM ordered
"""
