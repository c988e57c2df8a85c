"""SparkSession helpers and shared storage for intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spinledger.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings do not affect results.
SUGGESTED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_applications_with_package: set[str] = set()

# Maps (session ID, config key) to the original value followed by the active overrides.
_setting_history: dict[tuple[str, str], list[Any]] = {}
_settings_lock = threading.Lock()


def build_session(extra_conf: Mapping[str, Any] | None = None) -> SparkSession:
    """Build a session with `SUGGESTED_SETTINGS`. Master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("spinledger")
    return builder.config(
        map={**SUGGESTED_SETTINGS, **(extra_conf or {})}
    ).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if checkpoint_dir:
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spinledger-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    Iterative jobs use this instead of `checkpoint`. A checkpoint inherits its plan's size
    estimate, which every join multiplies, whereas a Parquet scan is planned using its actual size.
    """
    path = scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def list_staged_folders(spark: SparkSession) -> list[str]:
    """List the directories written by `stage`. Each can be deleted once its job has ended."""
    root = shared_folder(spark).rstrip("/")
    return sorted(
        f"{root}/{n}" for n in Folder(spark, root).names() if n.startswith("stage-")
    )


def clone_session(spark: SparkSession, values: Mapping[str, Any]) -> SparkSession:
    """Create an isolated session with the configuration of `spark`, overridden by `values`."""
    new_session = spark.newSession()
    parent_conf = spark.conf.getAll
    conf_diff = dict(parent_conf.items() - new_session.conf.getAll.items())
    for key, value in (conf_diff | dict(values)).items():
        new_session.conf.set(key, value)
    return new_session


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind `rows` so that another session in the same application plans the query."""
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in rows.schema
    )
    # A union uses the session of its left side. The optimizer then prunes that empty side.
    return spark.range(0).filter(F.lit(False)).select(*null_columns).union(rows)


def write_with_metrics(
    write_fn: Callable[[DataFrame], Any], rows: DataFrame, **totals: Column
) -> tuple[Any, dict[str, Any]]:
    """Run `write_fn(rows)` and return its result with `totals`, aggregated in the same pass."""
    observation = Observation()
    result = write_fn(
        rows.observe(observation, *(c.alias(name) for name, c in totals.items()))
    )
    return result, observation.get


def write_with_count(
    rows: DataFrame, write_fn: Callable[[DataFrame], Any] = checkpoint
) -> tuple[Any, int]:
    """Run `write_fn(rows)` and return its result with the row count."""
    result, metrics = write_with_metrics(write_fn, rows, n_rows=F.count("*"))
    return result, metrics["n_rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    # Let AQE coalesce small shuffle partitions, which Spark would otherwise cache as is.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True}
    with settings(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark SQL settings.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        for key, value in values.items():
            original = spark.conf.get(key, None)
            _setting_history.setdefault((session_id, key), [original]).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in values.items():
                original, *overrides = _setting_history.pop((session_id, key))
                overrides.remove(value)
                if overrides:
                    _setting_history[session_id, key] = [original, *overrides]
                restored = [original, *overrides][-1]
                if restored is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, restored)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, scratch_folder(spark, "package"))
        sc.addPyFile(folder.create("spinledger-workers.zip", buffer.getvalue()))
    _applications_with_package.add(sc.applicationId)
