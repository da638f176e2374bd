"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there rather than cached, so they survive executor loss.
Only the uniquely named folders created by this module are ever deleted.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from weekloom.sources.folders import Folder

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a warehouse subfolder if all executors can access it."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if not spark.sparkContext.master.startswith("local") and warehouse.uri().startswith(
        "file:"
    ):
        raise ValueError(
            f"set spark.checkpoint.dir to a folder that all executors share: the warehouse {warehouse.path} is on "
            "each machine's own disk, where rows would go missing"
        )
    return (warehouse / "weekloom-scratch").path


def create_scratch_folder(spark: SparkSession, hidden_in: Folder | None = None) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` or the application ends.

    For files that will be moved into an output, pass that output as `hidden_in` to create a hidden
    subfolder that readers ignore.
    """
    name = f"weekloom-{uuid.uuid4().hex}"
    folder = (
        hidden_in / f"_{name}"
        if hidden_in
        else Folder(spark, _get_shared_root(spark)) / name
    )
    folder.make()
    scope = _scoped_folders.get()
    if scope is None:
        file_system, path = folder.resolve()
        file_system.deleteOnExit(path)
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block or decorated function when it exits."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, path = folder.resolve()
            file_system.delete(path, True)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in scratch space to truncate the lineage and give the optimizer an accurate size."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result along with its size on disk in bytes."""
    folder = create_scratch_folder(rows.sparkSession)
    return _write_and_read_back(rows, folder), Folder(rows.sparkSession, folder).size()


def materialize_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediate scratch folders it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(build_fn(), folder)
