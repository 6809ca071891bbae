"""History of a revised series: every reported version with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.history import with_previous
from tidewater.plans import series as sp
from tidewater.plans.publish import month_of
from tidewater.sources.sinks import SnapshotTable, fresh_dir

HISTORY_COLUMNS = [*sp.CASE_VERSION_COLUMNS, "version_number", "valid_to", "new_cases_change"]


def revisions(reported: DataFrame) -> DataFrame:
    """Versions of each location and day in the order they were reported, copies counted once.

    A version is valid from ``reported_at`` until ``valid_to``, when the next one was
    reported, or still if that is NULL. ``new_cases_change`` is its difference to the
    version before. A day with very many versions is spread over tasks.
    """
    versions = reported.select(*sp.CASE_VERSION_COLUMNS).dropDuplicates(["location", "date", "reported_at"])
    numbered = with_previous(
        versions, ["location", "date"], ["reported_at"], ["new_cases"], "version_number", following=["reported_at"]
    )
    return numbered.withColumns(
        {"valid_to": F.col("next_reported_at"), "new_cases_change": F.col("new_cases") - F.col("previous_new_cases")}
    ).select(*HISTORY_COLUMNS)


class RevisionTable(SnapshotTable):
    """All versions of the case series, keyed by location, date and time of report.

    ``merge`` takes batches in any order and more than once: a version that arrives late
    changes the ``valid_to`` of the one before it and the change of the one after it. Only
    the months that a batch touches are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, revisions, HISTORY_COLUMNS, partition=month_of("date"))

    def merge(self, batch: DataFrame, sequence: int | None = None) -> DataFrame | None:
        def build(previous: DataFrame | None, rows: DataFrame) -> DataFrame:
            new = rows.select(*sp.CASE_VERSION_COLUMNS)
            return self.combine(new if previous is None else previous.select(*sp.CASE_VERSION_COLUMNS).unionByName(new))

        return self.merge_with(batch, self.next_sequence() if sequence is None else sequence, build)


def case_revision_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the case series into a table of all its versions, to explain why published figures changed."""
    return RevisionTable(spark, target or fresh_dir(spark, "case_revision_history")).merge(sp.cases(spark, base_dir))


CASE_REVISION_HISTORY_SQL = f"""
SELECT *, row_number() OVER versions AS version_number, LEAD(reported_at) OVER versions AS valid_to,
       new_cases - LAG(new_cases) OVER versions AS new_cases_change
FROM (SELECT DISTINCT {", ".join(sp.CASE_VERSION_COLUMNS)} FROM case_daily)
WINDOW versions AS (PARTITION BY location, date ORDER BY reported_at)
"""
