"""SparkSession builders with configuration tuned for these jobs.

The jobs produce the same results on any session. The reporting jobs never modify the configuration
of a session passed to them; the corpus operators limit the Arrow batch size if it is unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more distinct stages than the default codegen cache holds, and streams rerun them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, file listing launches one task per directory or file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}


def cluster_session(app_name: str = "tallyhouse") -> SparkSession:
    """Return a session whose master, memory and partition counts come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def create_local_session(cores: int = 8, driver_memory: str = "8g") -> SparkSession:
    """Return a local session tuned for inputs of a few megabytes to a few gigabytes."""
    local_conf = {
        "spark.driver.memory": driver_memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Sharing one class loader lets a restarted stream reuse its compiled generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Submissions compress about 20x, so even a small Parquet file is worth splitting.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallyhouse")
    return builder.config(map={**SPARK_CONF, **local_conf}).getOrCreate()
