"""Session configuration, the shared checkpoint directory, and checkpoints that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# These only affect performance, storage and timestamp display; no result depends on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Streaming defaults, unless the session overrides them. RocksDB keeps a large backlog's state on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings that Spark reads only once, at startup.
STARTUP_SETTINGS = {
    # A long-running job would otherwise retain every checkpoint it ever wrote.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in its own session and would otherwise recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "crossquote", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Recommended settings apply unless ``settings`` or ``spark-submit`` override them."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because a folder on a single machine is invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="crossquote-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/crossquote-{uuid.uuid4().hex}"


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    # Compression costs more than the few reads that follow, and would understate the size statistics.
    settings = {
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    with overridden(rows.sparkSession, settings):
        cached_df = rows.select("*").persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache ``rows`` for the duration of a ``with`` block, yielding the cached DataFrame and its row count."""
    with _persisted(rows) as cached_df:
        # Populate the cache and count in one stage. ``count()`` would rescan the populated cache and shuffle.
        observation = Observation()
        cached_df.select().observe(observation, count("*").alias("rows")).write.format(
            "noop"
        ).mode("append").save()
        yield cached_df, observation.get["rows"]


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that multiple consumers don't rescan the input."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_with_stats(rows: DataFrame) -> DataFrame:
    """Checkpoint like `materialise`, but give the planner actual size statistics instead of an estimate.

    Spark then broadcasts the result only if it really is small. Iterative algorithms need this too:
    estimates multiply at every join and would grow without bound across iterations.
    """
    with _persisted(rows) as cached_df:
        return materialise(cached_df.select("*"))
