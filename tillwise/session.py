"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tillwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs are tuned for.

    On a cluster ``master`` stays ``None`` so the launcher decides; tests and
    local runs pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so they
    survive the loss of an executor.  A session that runs on one machine may
    leave the setting out and gets a new temporary folder; on a cluster such a
    folder would not be visible to other executors, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="tillwise-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


#: Settings while an intermediate step is written.  Spark removes its shuffle files
#: at once; it would otherwise keep those of every step until the driver collects
#: garbage.  Python workers get fewer rows at a time, as texts can be long.
STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

#: Paths of the tables that each open block of :func:`scratch_tables` made.
_scratch: list[list[str]] = []


def materialize(df: DataFrame, name: str = "step", keep: bool = False) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as Parquet below the shared checkpoint folder and read
    back, so later stages prune columns and survive executor loss without
    repeating upstream work.  Inside :func:`scratch_tables` the table goes when
    the block ends; if it is to ``keep``, when the block around that one ends.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    if len(_scratch) > keep:
        _scratch[-1 - keep].append(path)
    with _step_settings(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Use :data:`STEP_CONF` for the writes in this block."""
    before = {key: spark.conf.get(key, None) for key in STEP_CONF}
    for key, value in STEP_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the tables that :func:`materialize` makes in this block at its end.

    The block gets the list of their paths; what it takes out stays.
    """
    _scratch.append([])
    try:
        yield _scratch[-1]
    finally:
        context = spark.sparkContext
        for made in _scratch.pop():
            path = context._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
