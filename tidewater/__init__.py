"""tidewater: Spark-native analytics for daily epidemic series and property-sale cleaning.

The library is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), table readers and writers (``sources``), whole jobs
(``plans``) and incremental versions of those jobs (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
