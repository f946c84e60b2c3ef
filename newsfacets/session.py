"""Where jobs keep durable data: the shared folder named by ``spark.checkpoint.dir``.

Jobs that write outputs, iterative algorithms that cut lineage and streaming queries
all need a folder that every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; this module only reads that setting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, without a trailing slash.

    Where none is named, a folder in the warehouse serves: like every table there, it can
    be reached by all executors.
    """
    value = (spark.conf.get("spark.checkpoint.dir", None)
             or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
             or spark.sparkContext.getCheckpointDir())
    return (value or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints").rstrip("/")


def run_dir(spark: SparkSession, name: str, stable_key: str | None = None) -> str:
    """A folder for one run of job ``name`` under the shared folder.

    Without ``stable_key`` every call gets a fresh folder, so concurrent runs never
    overwrite each other.  With it, the same key maps to the same folder, which is what
    a restartable job needs to find its earlier outputs.
    """
    leaf = stable_key if stable_key is not None else uuid.uuid4().hex
    return f"{shared_dir(spark)}/newsfacets/{name}/{leaf}"


def committed_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of the sub-folders ``name=N`` whose write has committed (``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [(status.getPath(), status.getPath().getName().partition("=")) for status in fs.listStatus(root)]
    return [int(number) for folder, (key, _, number) in folders
            if key == name and number.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]


def files_under(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, length and modification time of the file ``path``, or of every file in that folder."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(root))


def is_folder(spark: SparkSession, path: str) -> bool:
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(root).isDirectory()
