"""File system helpers for storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadcast-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's checkpoint folder, for output that should outlive the session."""
    return f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Qualify `location` with its scheme and host, so libraries outside Spark resolve it to the same path."""
    file_system, path = _hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_empty_folder(spark: SparkSession, location: str) -> str:
    """Create a folder and return its `qualified_uri`. Raise `FileExistsError` if it exists and is not empty."""
    file_system, path = _hadoop_path(spark, location)
    if file_system.exists(path) and len(file_system.listStatus(path)):
        raise FileExistsError(f"{location} is not empty")
    file_system.mkdirs(path)
    return qualified_uri(spark, location)


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder for intermediate data that is deleted when the application exits."""
    location = new_output_path(spark, prefix)
    file_system, path = _hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of `df` by writing it to shared storage and reading it back.

    The result survives executor loss and gives Spark accurate size statistics for choosing a join strategy.
    """
    location = f"{create_temp_folder(df.sparkSession, prefix)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in `parent` that have a `_SUCCESS` marker."""
    file_system, marker_glob = _hadoop_path(spark, f"{parent}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob pattern."""
    file_system, path = _hadoop_path(spark, pattern)
    return [match.getPath().toString() for match in file_system.globStatus(path) or []]


class FolderManager:
    """Allocates folder names in `parent`. All deletion goes through this class and is limited to its own folders."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark, self._parent = spark, parent
        self._locations: dict[str, str] = {}

    def add(self, prefix: str) -> str:
        """Register and return a unique folder name, so a retry never collides with a failed attempt's output."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._locations[name] = f"{self._parent}/{name}"
        return name

    def remove(self, names: Collection[str]) -> None:
        """Delete the folders in `names` that were registered by `add`, ignoring any others."""
        for name in [name for name in self._locations if name in names]:
            file_system, path = _hadoop_path(self._spark, self._locations[name])
            file_system.delete(path, True)
            del self._locations[name]
