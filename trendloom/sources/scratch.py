"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendloom.settings import is_local_mode
from trendloom.sources.files import ManagedDirectory

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendloom_"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    """Create a shared directory, deleted when the enclosing `scratch_scope` exits or otherwise at application exit."""
    scratch_dir = ManagedDirectory(spark, get_scratch_root(spark), f"trendloom_{label}")
    scratch_dir.create()
    scratch_dir.remove_at_exit()
    register_cleanup(scratch_dir.remove)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so long-running streams do not leak them."""
    with ExitStack() as stack:
        stack.callback(_active_scope.reset, _active_scope.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing `scratch_scope` exits. No-op outside a scope."""
    if scope := _active_scope.get():
        scope.callback(callback)


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with its row count, size in bytes and any requested metrics."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: Mapping[str, Any]
    folder: ManagedDirectory

    def discard(self) -> None:
        """Delete the staged files immediately, e.g. when an iteration's result is no longer needed."""
        self.folder.remove()

    def renamed(self, **column_mapping: str) -> "Staged":
        """Return a copy with columns renamed, given as `old_name="new_name"`."""
        return replace(self, frame=self.frame.withColumnsRenamed(column_mapping))


def stage(frame: DataFrame, **metrics: Column) -> Staged:
    """Materialize a DataFrame to scratch storage, truncating its lineage and collecting metrics during the write.

    Uses Parquet rather than `checkpoint()` so that downstream reads can prune columns and the optimizer
    has accurate size statistics.
    """
    spark = frame.sparkSession
    staging_dir = create_scratch_dir(spark, "stage")
    observation = Observation()
    agg_exprs = [
        metric.alias(name)
        for name, metric in {"_rows": F.count("*"), **metrics}.items()
    ]
    frame.observe(observation, *agg_exprs).write.mode("append").parquet(
        staging_dir.path
    )
    observed_metrics = observation.get
    staged_df = spark.read.schema(frame.schema).parquet(staging_dir.path)
    return Staged(
        staged_df,
        observed_metrics.pop("_rows"),
        staging_dir.size(),
        observed_metrics,
        staging_dir,
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Return a staged copy of a DataFrame so that it can be reused without recomputation."""
    return stage(frame).frame


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch data it created."""
    outer_scope = _active_scope.get()
    with scratch_scope():
        result_df = compute()
        _active_scope.set(outer_scope)
        return materialize(result_df)
