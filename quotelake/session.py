"""SparkSession configuration. These settings are optional and never affect results."""

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Long-running streams would otherwise accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for each column expression dominates the cost of a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Saves and micro-batches repeat their plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Whole-stage codegen over all tick columns can produce a method too large to JIT-compile, which
    # runs at a third of the speed. The limit suggested in Spark's docs splits such a stage up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def open_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, using the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("quotelake")
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def local_session(cores: int, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # The driver JVM runs all tasks, so throughput matters more than short GC pauses.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    return open_session(local_settings | (settings or {}))


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides that do not affect other threads."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        # Application-wide configs cannot be set here, but already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session
