"""Small helpers over the cluster file system (any Hadoop-supported URI)."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def root_paths(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """The absolute paths, without scheme and authority, that ``paths`` stand for.

    The file system expands wildcards itself, so ``*``, ``{a,b}``, ``[n]``, ``..``,
    doubled slashes and relative paths mean what they mean to Spark's readers.
    The folder above the first wildcard is added, for what arrives there later.
    """
    found = set()
    for path in [paths] if isinstance(paths, str) else paths:
        p, fs = _hadoop_path(spark, path)
        full = fs.makeQualified(p)
        plain = full.toUri().getPath()
        fixed = re.split(r"[*?\[{\\]", plain, maxsplit=1)[0]
        if fixed == plain:
            found.add(plain)
        else:
            found.add(fixed.rpartition("/")[0])
            found.update(status.getPath().toUri().getPath() for status in fs.globStatus(full) or [])
    return sorted(root.rstrip("/") for root in found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, folder: str, name: str) -> None:
    """Add ``name`` to what is published below ``folder``, by making one empty file.

    Data written before counts from here on, all of it at once.
    """
    p, fs = _hadoop_path(spark, f"{folder}/{name}")
    fs.create(p, False).close()


def published(spark: SparkSession, folder: str) -> list[str]:
    """The names published below ``folder``, ascending."""
    p, fs = _hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output directory already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI of its file system (scheme, authority, absolute path)."""
    p, fs = _hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def refuse_nested(spark: SparkSession, inputs: str | list[str], output: str) -> None:
    """Fail when the output directory is one of the inputs or lies inside one.

    A later run would otherwise read the earlier run's output as input.
    """
    out = qualified(spark, output)
    for src in [inputs] if isinstance(inputs, str) else inputs:
        root = qualified(spark, src)
        if out == root or out.startswith(root + "/"):
            raise ValueError(f"output {output} lies inside input {src}; keep them apart")


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh directory under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory), which on a cluster is storage every executor can reach.  A new
    unique sub-directory is returned on each call; nothing is created or removed.
    """
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint directory).

    When neither is set and Spark runs in local mode (one machine, so a local
    folder is shared by every task), a fresh folder is made and registered as
    the checkpoint directory.  On a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        # Named in the session only: register it so that checkpoint() uses it too.
        sc.setCheckpointDir(base)
        return base
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="linetally-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base
