"""SparkSession builder with default configuration tuned for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A nightly run or micro-batch uses hundreds of codegen classes; these two settings let later runs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Any other session works too; results do not depend on these settings."""
    builder = SparkSession.builder.appName("heatledger").config(
        map=DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
