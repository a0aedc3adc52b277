"""SparkSession factory with default configuration tuned for the jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution (AQE) regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Every sort, join and aggregate in a task first zeroes a memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Iterations and micro-batches repeat the same stages, so let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Joins on user or book rely on AQE splitting the skewed partitions of hot keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late ratings are never dropped, so streaming state is unbounded and outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shelfwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit --conf`` override the defaults."""
    overrides = list((settings or {}).items())
    # SparkConf only exposes spark-submit settings once it is connected to the JVM.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName(app_name).setAll(overrides)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
