"""Spark session utilities shared by all jobs: size limits, scratch paths and checkpointing."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Action = Callable[[], Any]


@dataclass(frozen=True)
class Limit:
    """A size limit that controls work distribution without affecting results. Tune it via session config ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BLOCK_ROWS = Limit("spark.quoteloom.blockRows", 250_000)
TASK_BARS = Limit("spark.quoteloom.taskBars", 150_000)
BROADCAST_BYTES = Limit("spark.quoteloom.broadcastBytes", 64 * 1024 * 1024)
BLOCK_RETURNS = Limit("spark.quoteloom.blockReturns", 4_000_000)
TILE_SYMBOLS = Limit("spark.quoteloom.tileSymbols", 1024)

# Duplicate keys are valid JSON (the last value is used), but Spark rejects them by default.
_REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the config required for correct results to an externally created session.

    Called automatically when opening a warehouse, a stream or a data directory.
    """
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def session_builder(app_name: str = "quoteloom") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. Master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.Builder()
        .appName(app_name)
        .config(
            map={
                **_REQUIRED_SETTINGS,
                "spark.sql.session.timeZone": "UTC",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
                # Streams checkpoint every micro-batch and would otherwise fill the checkpoint directory.
                "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
                # Capturing the Python call site of each expression doubles plan construction time.
                "spark.python.sql.dataFrameDebugging.enabled": "false",
                # A micro-batch generates more classes than the default cache holds, forcing recompilation on every batch.
                "spark.sql.codegen.cache.maxEntries": "2000",
                "spark.ui.enabled": "false",
            }
        )
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without.

    It gets a temporary folder of its own, which is removed when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quoteloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path under the checkpoint directory that is unique across calls and runs."""
    return f"{_get_checkpoint_dir(spark)}/quoteloom-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the named ``aggregates`` over all rows in the same pass."""
    metrics = Observation()
    return (
        materialize(
            rows.observe(
                metrics, *(expr.alias(name) for name, expr in aggregates.items())
            )
        ),
        metrics.get,
    )


def evaluate_once(
    rows: DataFrame, passthrough_cols: list[str], **values: Column
) -> DataFrame:
    """Select ``passthrough_cols`` and the named ``values``, evaluating each expression once per row.

    Catalyst inlines a projected expression into every downstream filter on it, which could, for example, re-parse
    a payload for each reference. Wrapping the expressions in a generator acts as an optimization barrier.
    """
    aliased_exprs = [expr.alias(name) for name, expr in values.items()]
    return rows.select(*passthrough_cols, F.inline(F.array(F.struct(*aliased_exprs))))


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
