"""Spark session configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, and codegen over all report columns can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job runs many small queries; the default of 100 entries would recompile shared code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Set the master and resources via ``spark-submit`` or ``options``."""
    builder = SparkSession.builder.appName("joulebook")
    return builder.config(map={**_OPTIONS, **(options or {})}).getOrCreate()
