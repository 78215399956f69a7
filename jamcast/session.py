"""SparkSession configuration tuned for jamcast jobs.

The library produces the same results in any session; these settings only improve performance and resource usage.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings that must be applied before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    # Streaming jobs checkpoint DataFrames in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults applied unless already set in the cluster configuration or on the command line.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # The default, INT96, has no column statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep input partitions small: these tables hold about 100,000 rows per MB, and each row needs parsing.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # Watermarked buckets keep a state row per monitor and open minute, which outgrows the heap on a large network.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "jamcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` take precedence over all other configuration."""
    conf = SparkConf().setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    spark = SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    defaults = dict(DEFAULT_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
