"""Operators on daily series addressed by (entity, date).

Two kinds of measure exist: daily increments (``new_*``), which may be summed
over days, and cumulative counters (``total_*``), which may only be summed across
entities on one day or taken at an entity's newest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.rates import fractional_share, percent
from tidewater.functions.text import parse_int64
from tidewater.operators.relational import grid_join, keys_to_split, pair_join
from tidewater.operators.versions import keep_greatest


def outcome_rate(
    df: DataFrame, num: str = "total_deaths", den: str = "total_cases", out: str = "death_percentage"
) -> DataFrame:
    """Add ``num`` as a percentage of ``den`` (NULL on a zero denominator)."""
    return df.withColumn(out, percent(num, den))


def per_capita_rate(
    df: DataFrame, value: str = "total_cases", base: str = "population", out: str = "infection_rate"
) -> DataFrame:
    """Add ``value`` as a percentage of ``base``; not capped at 100."""
    return df.withColumn(out, percent(value, base))


def daily_share(
    df: DataFrame,
    value: str = "new_vaccinations",
    base: str = "population",
    out: str = "daily_share",
    integer_division: bool = False,
) -> DataFrame:
    """Add the day's own ``value`` as a percentage of ``base``, dividing first.

    Division is fractional unless ``integer_division`` asks for truncation.
    """
    if integer_division:
        expr = F.call_function("div", F.col(value), F.nullif(F.col(base), F.lit(0))) * 100
    else:
        expr = fractional_share(value, base)
    return df.withColumn(out, expr)


def peak_rate(
    df: DataFrame,
    keys: Sequence[str] = ("location", "population"),
    value: str = "total_cases",
    base: str = "population",
    count_name: str = "highest_infection_count",
    rate_name: str = "infection_rate",
) -> DataFrame:
    """Per group: the largest ``value`` and the largest per-row percentage of ``base``."""
    return df.groupBy(*keys).agg(
        F.max(value).alias(count_name), F.max(percent(value, base)).alias(rate_name)
    )


def peak_by_entity(
    df: DataFrame, entity: str = "location", value: str = "total_deaths", out: str = "total_death_count"
) -> DataFrame:
    """Largest ``value`` per entity: a counter's peak, not its last value or a sum."""
    return df.groupBy(entity).agg(F.max(value).alias(out))


def peak_by_parent(
    df: DataFrame, parent: str = "continent", value: str = "total_deaths", out: str = "total_death_count"
) -> DataFrame:
    """Largest ``value`` of any single row in each parent group (a maximum, not a total)."""
    return df.groupBy(parent).agg(F.max(value).alias(out))


def peak_from_text(
    df: DataFrame,
    entity: str = "location",
    text: str = "total_deaths",
    out: str = "total_death_count",
    on_error: str = "null",
) -> DataFrame:
    """Numeric (not lexical) maximum of a counter stored as text.

    ``on_error="null"`` treats unreadable text as missing; ``"raise"`` fails the
    job on the first unreadable, non-NULL value.
    """
    value = parse_int64(text)
    if on_error == "raise":
        value = F.when(
            F.col(text).isNotNull() & value.isNull(),
            F.raise_error(F.concat(F.lit("not an integer: "), F.col(text))),
        ).otherwise(value)
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'raise'")
    return df.groupBy(entity).agg(F.max(value).alias(out))


def sums_with_rate(
    df: DataFrame,
    group: Sequence[str],
    den: str,
    num: str,
    den_name: str,
    num_name: str,
    rate_name: str,
) -> DataFrame:
    """Per group: sum of ``den``, sum of ``num`` and num as a percentage of den.

    Sums skip NULLs and are NULL when nothing was summed. With an empty ``group``
    the result is exactly one row, even over no input.
    """
    sums = df.groupBy(*group).agg(
        F.sum(den).cast("long").alias(den_name), F.sum(num).cast("long").alias(num_name)
    )
    return sums.withColumn(rate_name, percent(num_name, den_name))


def cumulative_by_date(df: DataFrame, date: str = "date") -> DataFrame:
    """Per date: summed counters over entities present that day, and their death rate."""
    return sums_with_rate(
        df, [date], "total_cases", "total_deaths", "cumulative_cases", "cumulative_deaths", "death_percentage"
    )


def daily_by_date(df: DataFrame, date: str = "date") -> DataFrame:
    """Per date: summed increments and the day's death rate."""
    return sums_with_rate(
        df, [date], "new_cases", "new_deaths", "daily_cases", "daily_deaths", "death_percentage_daily"
    )


def grand_totals(df: DataFrame) -> DataFrame:
    """One row: all increments summed, and the overall death rate."""
    return sums_with_rate(
        df, [], "new_cases", "new_deaths", "cumulative_new_cases", "cumulative_new_deaths", "death_percentage"
    )


def latest_per_entity(
    df: DataFrame,
    entity: str = "location",
    date: str = "date",
    tiebreak: Sequence[str] = ("reported_at",),
    cols: Sequence[str] = ("total_cases", "total_deaths"),
) -> DataFrame:
    """Each entity's newest row (latest date, then ``tiebreak``), even if its counters are NULL."""
    return keep_greatest(df.select(entity, date, *tiebreak, *cols), [entity], [date, *tiebreak]).select(
        entity, date, *cols
    )


def latest_totals(df: DataFrame, entity: str = "location", date: str = "date") -> DataFrame:
    """One row: counters of each entity's newest row, summed, and their death rate."""
    latest = latest_per_entity(df, entity, date)
    return sums_with_rate(latest, [], "total_cases", "total_deaths", "total_cases", "total_deaths", "death_percentage")


def reconcile_totals(df: DataFrame, entity: str = "location", date: str = "date") -> DataFrame:
    """Two labelled rows: the rate from newest counters and the rate from summed increments."""
    by_location = latest_totals(df, entity, date).select(
        F.lit("By Location (Latest Records)").alias("metric_type"), "total_cases", "total_deaths", "death_percentage"
    )
    by_day = sums_with_rate(
        df, [], "new_cases", "new_deaths", "total_cases", "total_deaths", "death_percentage"
    ).select(F.lit("By Day (Sum of Daily Cases)").alias("metric_type"), "total_cases", "total_deaths", "death_percentage")
    return by_location.unionByName(by_day)


def running_total(
    df: DataFrame,
    entity: str = "location",
    date: str = "date",
    value: str = "new_vaccinations",
    out: str = "rolling_people_vaccinated",
    one_row_per_date: bool = False,
) -> DataFrame:
    """Add each entity's running sum of ``value`` over dates up to and including the row's.

    Rows sharing a date share one total (a RANGE frame); NULLs are skipped and the
    total stays NULL until a value is seen. A window holds at most one row per
    day of an entity: when ``df`` may repeat an (entity, date), the sum is first
    reduced to one row per (entity, date) with a partial aggregation, the window
    runs over those daily rows, and the totals are joined back. A hot entity
    therefore never sends all its rows to one task. With ``one_row_per_date`` the
    caller guarantees that bound already and the window runs on ``df`` directly.
    """
    w = Window.partitionBy(entity).orderBy(date).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if one_row_per_date:
        return df.withColumn(out, F.sum(value).over(w).cast("long"))
    daily = df.groupBy(entity, date).agg(F.sum(value).alias("_day_total"), F.count(F.lit(1)).alias("_rows"))
    return with_running_daily_total(df, daily, entity, date, out)


def with_running_daily_total(
    rows: DataFrame, daily: DataFrame, entity: str, date: str, out: str, day_total: str = "_day_total"
) -> DataFrame:
    """Join to ``rows`` the running sum over dates of ``daily`` (one row per entity and date).

    ``daily`` also holds ``_rows``, how many of ``rows`` share its entity and
    date, so the join spreads a hot day without counting ``rows`` again.
    """
    w = Window.partitionBy(entity).orderBy(date).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(entity, date, F.sum(day_total).over(w).cast("long").alias(out))
    counts = daily.select(entity, date, F.col("_rows").alias("_left_rows"), F.lit(1).cast("long").alias("_right_rows"))
    return pair_join(rows, running, [entity, date], counts=counts).select(*rows.columns, out)


def running_total_of_matches(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = ("location", "date"),
    cols: Sequence[str] = ("continent", "location", "date", "population"),
    value: str = "new_vaccinations",
    out: str = "rolling_people_vaccinated",
) -> DataFrame:
    """Match ``left`` rows to ``right`` rows on ``keys`` and add the running total of ``value``.

    Same result as ``running_total(attach_measures(...))``, planned so that the
    row-level match is computed once: the day totals come from both sides
    pre-aggregated per key (matching rows of a key multiply, so a day's total
    over the matched pairs is the left row count times the right side's sum).
    Only those small per-key rows are summed over dates. The totals join the
    right side before the match, which has fewer rows than its result.
    ``keys`` are (entity, date).
    """
    entity, date = keys
    left_counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_left_rows"))
    right_sums = right.groupBy(*keys).agg(F.sum(value).alias("_right_sum"), F.count(F.lit(1)).alias("_right_rows"))
    per_key = left_counts.join(right_sums, list(keys), "inner")
    w = Window.partitionBy(entity).orderBy(date).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    daily = per_key.select(*keys, (F.col("_left_rows") * F.col("_right_sum")).alias("_day_total"))
    running = daily.select(*keys, F.sum("_day_total").over(w).cast("long").alias(out))
    hot = keys_to_split(per_key, keys)
    totalled = grid_join(right.select(*keys, value), running, keys, hot)
    return grid_join(left.select(*dict.fromkeys([*cols, *keys])), totalled, keys, hot).select(*cols, value, out)


def running_coverage(
    df: DataFrame,
    entity: str = "location",
    date: str = "date",
    value: str = "new_vaccinations",
    base: str = "population",
    running: str = "rolling_people_vaccinated",
    out: str = "rolling_people_vaccinated_rate",
    one_row_per_date: bool = False,
) -> DataFrame:
    """Running total of ``value`` and that total as a percentage of ``base``."""
    totals = running_total(df, entity, date, value, running, one_row_per_date)
    return totals.withColumn(out, percent(running, base))


def final_coverage(
    df: DataFrame,
    keys: Sequence[str] = ("continent", "location", "population"),
    running: str = "rolling_people_vaccinated",
    base: str = "population",
) -> DataFrame:
    """Per group: the highest running total reached and its percentage of ``base``."""
    return (
        df.groupBy(*keys)
        .agg(F.max(running).alias("total_vac"))
        .withColumn("vac_rate", percent("total_vac", base))
    )


def current_versions(
    df: DataFrame, keys: Sequence[str] = ("location", "date"), order: Sequence[str] = ("reported_at",)
) -> DataFrame:
    """The newest reported version of each key (greatest ``order``, NULL lowest)."""
    return keep_greatest(df, keys, order)


def reported_by(df: DataFrame, cutoff, column: str = "reported_at") -> DataFrame:
    """Rows that had arrived by ``cutoff`` (inclusive): the table as it was known then."""
    return df.where(F.col(column) <= F.lit(cutoff))
