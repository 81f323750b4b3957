"""File-system helpers that go through Hadoop's FileSystem, so the same code
works for local paths, HDFS and object stores."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in ``path``; none if it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    return [one.getPath().getName() for one in fs.listStatus(hpath)] if fs.exists(hpath) else []


def describe_files(spark: SparkSession, pattern: str) -> list[str]:
    """Path, size and time of change of the files that match ``pattern``, and of those in matching folders."""
    fs, hpath = _hadoop_path(spark, pattern)
    found = []
    for one in fs.globStatus(hpath) or []:
        files = fs.listStatus(one.getPath()) if one.isDirectory() else [one]
        found += [f"{file.getPath()} {file.getLen()} {file.getModificationTime()}" for file in files]
    return sorted(found)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; an error if it exists."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, False).close()


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is created
    and registered as the checkpoint directory. On a cluster an unset value is
    an error, since a machine-local folder is not visible to other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="martstar-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def join_path(*parts: str) -> str:
    """Join path parts with '/', keeping a URI scheme intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])
