"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local_mode
from tillhouse.sources.files import TemporaryFolder, escape_glob

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir`. It lasts as long as its `scratch_scope` or the application."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/tillhouse-{uuid4().hex}"
    folder = TemporaryFolder(spark, path)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in a block or function on exit. Results must be persisted elsewhere."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Compute `rows` once, write them to a scratch table and return that table.

    Like a reliable checkpoint, this truncates lineage and survives executor loss. It also allows
    downstream column pruning and gives Spark accurate size statistics for join planning.
    Setting `compact` uses zstd compression, trading write time for disk space, which suits text-heavy tables.
    """
    return _materialize_to_parquet(
        create_scratch_folder(rows.sparkSession), rows, "zstd" if compact else None
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` for steps whose intermediate data is much larger than their single result.

    Yields a function like `materialize` whose result remains available after the block exits. Inside the
    block, shuffle files are deleted as soon as the step that wrote them ends, without waiting for garbage collection.
    """
    materialize_result = partial(_materialize_to_parquet, create_scratch_folder(spark))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        with scratch_scope():
            yield materialize_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)


def _materialize_to_parquet(
    folder: str, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    writer = rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
