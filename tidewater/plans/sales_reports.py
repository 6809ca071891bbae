"""Market reports, a parcel register and a review list from property-sale records.

A ``*_SQL`` constant after a job states its result in SQL over a view ``parcel_sale``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import parse_sale_day, split_at_first, strip_white_space
from tidewater.operators import cleaning as cl
from tidewater.operators.duplicates import NARROW_KEY, WIDE_KEY
from tidewater.operators.components import components
from tidewater.operators.history import with_previous
from tidewater.plans import sales as sp
from tidewater.sources.sinks import fresh_dir, write_new_table

_CURRENT_SQL = sp.SALES_CURRENT_RECORDS_SQL


def current_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently loaded version of each sale record."""
    return sp.sales_current_records_frame(sp.sales(spark, base_dir))


# --- prices ---------------------------------------------------------------------------------


def city_name(city: Column) -> Column:
    """The part of ``city`` after its last comma in capitals, without outer white space; NULL if nothing is left."""
    return F.nullif(F.upper(strip_white_space(F.substring_index(city, ",", -1))), F.lit(""))


def sale_prices_by_city_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of sales, median price and its change since the previous quarter, per city and quarter.

    Runs on cleaned current records without duplicates. Sales are first counted per city,
    quarter and price, which spreads a large city over tasks; the exact median is taken
    from those counts. Cities without a name and sales without a readable date are groups
    of their own.
    """
    cleaned = sp.clean_records(current_sales(spark, base_dir), deduplicate=True).where("sale_price > 0")
    prices = cleaned.groupBy(
        city_name(F.col("city")).alias("city"), F.trunc("sale_date", "quarter").alias("quarter"), "sale_price"
    ).agg(F.count("*").alias("sales"))
    quarters = prices.groupBy("city", "quarter").agg(
        F.sum("sales").alias("number_of_sales"), F.percentile("sale_price", F.lit(0.5), F.col("sales")).alias("median_price")
    )
    by_quarter = Window.partitionBy("city").orderBy("quarter")
    before = F.when(
        F.lag("quarter").over(by_quarter) == F.add_months("quarter", -3), F.lag("median_price").over(by_quarter)
    )
    return quarters.withColumn("change_percentage", (F.col("median_price") - before) * 100 / before)


SALE_PRICES_BY_CITY_QUARTER_SQL = f"""
WITH current_sale AS ({_CURRENT_SQL}),
cleaned AS ({sp.CLEAN_SALES_DEDUP_SQL.replace("FROM parcel_sale", "FROM current_sale")}),
quarters AS (
  SELECT NULLIF(upper(regexp_replace(regexp_extract(city, '[^,]*$'), '^\\s+|\\s+$', '', 'g')), '') AS city,
         CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter, COUNT(*) AS number_of_sales, median(sale_price) AS median_price
  FROM cleaned WHERE sale_price > 0 GROUP BY 1, 2)
SELECT q.*, (q.median_price - p.median_price) * 100 / p.median_price AS change_percentage
FROM quarters q LEFT JOIN quarters p ON q.city IS NOT DISTINCT FROM p.city AND p.quarter = q.quarter - INTERVAL 3 MONTHS
"""


def repeat_sales(records: DataFrame) -> DataFrame:
    """Each two successive sales of one property in different quarters: ``(earlier, later, growth)``.

    A property is a parcel with one street address, whatever its letter case and outer
    white space. ``earlier`` and ``later`` are the first days of the quarters and ``growth``
    is the natural logarithm of the later price over the earlier. Sales entered twice
    change nothing. Sales are summed up per day before they are put in order, so even a
    property with very many sales has no more rows than the calendar has days.
    """
    _, address, _ = split_at_first("property_address")
    days = (
        records.where(F.col("parcel_id").isNotNull() & (F.col("sale_price") > 0))
        .select("parcel_id", F.lower(strip_white_space(address)).alias("address"), parse_sale_day("sale_date").alias("day"), "sale_price")
        .where(F.col("address").isNotNull() & F.col("day").isNotNull())
        .groupBy("parcel_id", "address", "day")
        .agg(F.min("sale_price").alias("first_price"), F.max("sale_price").alias("last_price"))
    )
    # sales of one day lie in one quarter, so only a day's first and last price meet those of other days
    pairs = with_previous(days, ["parcel_id", "address"], ["day"], ["day", "last_price"], small_groups=True)
    return pairs.select(
        F.trunc("previous_day", "quarter").alias("earlier"),
        F.trunc("day", "quarter").alias("later"),
        F.log(F.col("first_price") / F.col("previous_last_price")).alias("growth"),
    ).where(F.col("earlier") < F.col("later"))


def fit_price_levels(sums: pd.DataFrame) -> pd.DataFrame:
    """Least-squares price level of each quarter from ``sums(earlier, later, pairs, growth)``, one row per pair of quarters.

    The level of the earliest quarter is 100. A quarter that no chain of pairs links to it has none.
    """
    quarters = np.unique(np.concatenate([sums.earlier, sums.later]))
    a, b = np.searchsorted(quarters, sums.earlier), np.searchsorted(quarters, sums.later)
    shared = np.zeros((len(quarters), len(quarters)))
    np.add.at(shared, (a, b), sums.pairs)
    shared += shared.T
    growth = np.zeros(len(quarters))
    np.add.at(growth, b, sums.growth.astype(float))
    np.subtract.at(growth, a, sums.growth.astype(float))
    linked = np.arange(len(quarters)) == 0
    while (wider := linked | (shared[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = wider
    level = np.where(linked, 0.0, np.nan)
    free = np.flatnonzero(linked)[1:]
    # where the sum of squares is smallest, its slope by every level is zero
    slopes = np.diag(shared.sum(axis=1)) - shared
    level[free] = np.linalg.solve(slopes[np.ix_(free, free)], growth[free])
    index = [100 * np.exp(x) if known else None for x, known in zip(level, linked, strict=True)]
    return pd.DataFrame({"quarter": quarters, "number_of_pairs": shared.sum(axis=1).astype(int), "price_index": index})


def repeat_sale_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """House price index by quarter from repeated sales of the same property.

    Only prices of one property are compared with each other, so a changing mix of
    properties sold does not move the index. The pairs are summed per two quarters on all
    tasks; one task fits the levels to those sums, whose number depends on the calendar and
    not on the sales.
    """
    # sums of decimals do not depend on the order of rows
    sums = repeat_sales(current_sales(spark, base_dir)).groupBy("earlier", "later").agg(
        F.count("*").alias("pairs"), F.sum(F.col("growth").cast("decimal(28,16)")).cast("double").alias("growth")
    )
    return sums.groupBy().applyInPandas(fit_price_levels, "quarter date, number_of_pairs long, price_index double")


def sale_price_outliers(spark: SparkSession, base_dir: str, factor: float = 5) -> DataFrame:
    """Sales priced at least ``factor`` times above or below the median of comparable sales, for review.

    Comparable are sales of one land use, city and year. Medians come from counts per price,
    so a large city is spread over tasks. They are written before they are matched with the
    sales: Spark then knows how few they are and need not shuffle the sales. Should they be
    too many for that, adaptive execution splits a large city in the join.
    """
    cleaned = sp.clean_records(current_sales(spark, base_dir), deduplicate=True).where("sale_price > 0")
    sales = write_new_table(
        cleaned.select(
            "unique_id", "parcel_id", "land_use", city_name(F.col("city")).alias("city"), "sale_date", "sale_price",
            F.year("sale_date").alias("year"),
        ),
        fresh_dir(spark, "priced-sales"),
    )
    group = ["land_use", "city", "year"]
    prices = sales.groupBy(*group, "sale_price").agg(F.count("*").alias("sales"))
    usual = write_new_table(
        prices.groupBy(*group).agg(
            F.percentile("sale_price", F.lit(0.5), F.col("sales")).alias("usual_price"), F.sum("sales").alias("number_of_comparables")
        ),
        fresh_dir(spark, "usual-prices"),
    )
    comparable = reduce(and_, (sales[c].eqNullSafe(usual[c]) for c in group))
    far = (F.col("sale_price") >= factor * F.col("usual_price")) | (F.col("sale_price") * factor <= F.col("usual_price"))
    return sales.join(usual, comparable).where(far).select(
        "unique_id", "parcel_id", sales.land_use, sales.city, "sale_date", "sale_price", "usual_price", "number_of_comparables"
    )


SALE_PRICE_OUTLIERS_SQL = f"""
WITH current_sale AS ({_CURRENT_SQL}),
cleaned AS ({sp.CLEAN_SALES_DEDUP_SQL.replace("FROM parcel_sale", "FROM current_sale")}),
sales AS (
  SELECT unique_id, parcel_id, land_use,
         NULLIF(upper(regexp_replace(regexp_extract(city, '[^,]*$'), '^\\s+|\\s+$', '', 'g')), '') AS city, sale_date, sale_price
  FROM cleaned WHERE sale_price > 0)
SELECT *, median(sale_price) OVER comparable AS usual_price, COUNT(*) OVER comparable AS number_of_comparables
FROM sales
WINDOW comparable AS (PARTITION BY land_use, city, year(sale_date))
QUALIFY sale_price >= 5 * usual_price OR sale_price * 5 <= usual_price
"""


# --- register --------------------------------------------------------------------------------


def parcel_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One master record per parcel: its last sale, newest known owner and newest known property facts.

    Records are ranked by sale day, load time and id, undated ones last. An owner keeps the
    address given with the name; every other fact comes from the newest record that has it.
    All sources are found in one partially aggregated pass, so a parcel with very many
    records sends one row per task.
    """
    known = current_sales(spark, base_dir).where(F.col("parcel_id").isNotNull())
    records = known.withColumn("sale_day", parse_sale_day("sale_date"))
    rank = ("sale_day", "loaded_at", "unique_id")

    def newest(name: str, *cols: str, known: bool = True) -> Column:
        # structs compare field by field, NULL lowest
        ranked = F.struct(*rank, F.struct(*cols).alias("facts"))
        return F.max(F.when(F.col(cols[0]).isNotNull(), ranked) if known else ranked).alias(name)

    facts = ("property_address", "acreage", "tax_district", "land_value")
    best = records.groupBy("parcel_id").agg(
        newest("sale", "land_use", "sale_price", known=False),
        newest("owner", "owner_name", "owner_address"),
        *[newest(c, c) for c in facts],
        F.count("*").alias("number_of_records"),
    )
    fact = {c: F.col(f"{c}.facts.{c}").alias(c) for c in facts}
    return best.select(
        "parcel_id",
        F.col("sale.facts.land_use").alias("land_use"),
        fact["property_address"],
        F.col("sale.sale_day").alias("last_sale_day"),
        F.col("sale.facts.sale_price").alias("last_sale_price"),
        F.col("owner.facts.owner_name").alias("owner_name"),
        F.col("owner.facts.owner_address").alias("owner_address"),
        fact["acreage"],
        fact["tax_district"],
        fact["land_value"],
        "number_of_records",
    )


def _newest_sql(col: str, known: str | None = None) -> str:
    order = "sale_day DESC NULLS LAST, loaded_at DESC, unique_id DESC"
    return f"first({col} ORDER BY {order})" + (f" FILTER ({known} IS NOT NULL)" if known else "")


PARCEL_REGISTER_SQL = f"""
SELECT parcel_id, {_newest_sql("land_use")} AS land_use, {_newest_sql("property_address", "property_address")} AS property_address,
       {_newest_sql("sale_day")} AS last_sale_day, {_newest_sql("sale_price")} AS last_sale_price,
       {_newest_sql("owner_name", "owner_name")} AS owner_name, {_newest_sql("owner_address", "owner_name")} AS owner_address,
       {_newest_sql("acreage", "acreage")} AS acreage, {_newest_sql("tax_district", "tax_district")} AS tax_district,
       {_newest_sql("land_value", "land_value")} AS land_value, COUNT(*) AS number_of_records
FROM (SELECT *, {sp.SALE_DAY_SQL} AS sale_day FROM ({_CURRENT_SQL})) WHERE parcel_id IS NOT NULL GROUP BY parcel_id
"""


def owner_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of owners linked by joint ownership, directly or through others, with what they own together.

    Owners of a parcel are separated by ``&``; letter case and order do not matter. Each is
    linked with the first of them only, so a parcel with many owners adds as many links.
    """
    names = F.transform(F.split(F.upper("owner_name"), "&"), strip_white_space)
    owned = write_new_table(
        parcel_register(spark, base_dir)
        .where("owner_name is not null")
        .select(F.array_distinct(F.filter(names, lambda n: n != "")).alias("owners"), "acreage", "land_value")
        .where(F.size("owners") > 0)
        .withColumn("first_owner", F.array_min("owners")),
        fresh_dir(spark, "owned-parcels"),
    )
    links = owned.select(F.explode("owners").alias("a"), F.col("first_owner").alias("b")).distinct()
    groups = components(links)
    group_of = lambda rows, owner: rows.join(groups, F.col(owner) == F.col("node"), "left").withColumn(
        "group_name", F.coalesce("component", owner)
    )
    # what a first owner's parcels add up to comes before the join, so a very large owner is one row there
    per_owner = owned.groupBy("first_owner").agg(
        F.count("*").alias("parcels"), F.sum("acreage").alias("acres"), F.sum("land_value").alias("land")
    )
    totals = group_of(per_owner, "first_owner").groupBy("group_name").agg(
        F.sum("parcels").alias("number_of_parcels"), F.sum("acres").alias("acreage"), F.sum("land").cast("long").alias("land_value")
    )
    members = group_of(links.select("a").distinct(), "a").groupBy("group_name").agg(F.count("*").alias("number_of_owners"))
    return members.join(totals, "group_name").select(
        "group_name", "number_of_owners", "number_of_parcels", "acreage", "land_value"
    )


# --- conflicting entries -------------------------------------------------------------------------

# Owner and property facts that entries of one sale should agree on.
COMPARED_COLUMNS = tuple(c for c in WIDE_KEY if c not in NARROW_KEY)


def sales_conflicting_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales entered more than once whose entries disagree on owner or property facts.

    Duplicate removal keeps several records of each of these. Values are compared exactly
    after filling addresses and reading dates; a missing value differs from a known one.
    Entries are summed up per record id first, then per sale, so a sale with very many
    entries is never gathered in one task.
    """
    records = cl.standardize_date(cl.fill_from_peers(sp.sales(spark, base_dir)), "sale_date")
    key = list(NARROW_KEY)
    per_id = records.groupBy(*key, "unique_id").agg(
        *[f(c).alias(f"{name}_{c}") for c in COMPARED_COLUMNS for name, f in (("least", F.min), ("most", F.max))],
        *[F.max(F.col(c).isNull()).alias(f"unknown_{c}") for c in COMPARED_COLUMNS],
    )
    per_sale = per_id.groupBy(*key).agg(
        F.min("unique_id").alias("lowest_unique_id"),
        F.count("*").alias("number_of_records"),
        *[F.min(f"least_{c}").alias(f"least_{c}") for c in COMPARED_COLUMNS],
        *[F.max(f"most_{c}").alias(f"most_{c}") for c in COMPARED_COLUMNS],
        *[F.max(f"unknown_{c}").alias(f"unknown_{c}") for c in COMPARED_COLUMNS],
    )
    differs = lambda c: (F.col(f"least_{c}") != F.col(f"most_{c}")) | (F.col(f"unknown_{c}") & F.col(f"most_{c}").isNotNull())
    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in COMPARED_COLUMNS]))
    return per_sale.select(*key, "lowest_unique_id", "number_of_records", differing.alias("differing_columns")).where(
        F.size("differing_columns") > 0
    )


SALES_CONFLICTING_ENTRIES_SQL = f"""
SELECT * FROM (
  SELECT {", ".join(NARROW_KEY)}, MIN(unique_id) AS lowest_unique_id, COUNT(DISTINCT unique_id) AS number_of_records,
         list_filter([{", ".join(f"CASE WHEN COUNT(DISTINCT {c}) + MAX(CAST({c} IS NULL AS INTEGER)) > 1 THEN '{c}' END" for c in COMPARED_COLUMNS)}],
             lambda x: x IS NOT NULL) AS differing_columns
  FROM ({sp.CLEANED_KEYS_SQL}) GROUP BY ALL)
WHERE len(differing_columns) > 0
"""
