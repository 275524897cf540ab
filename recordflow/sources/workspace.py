"""Shared scratch space for staged inputs, sink folders and stream checkpoints.

Jobs that write (record sinks, quarantine tables, streaming checkpoints) need a
folder every executor can reach. On a cluster that is the shared folder named
by ``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local folder there. Only a local-mode session without the setting
gets a fresh temporary folder, which is then set as the checkpoint directory so
that ``DataFrame.checkpoint()`` uses the same place.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up in local mode when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="recordflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/recordflow/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _entries(spark: SparkSession, path: str) -> list:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(hpath)) if fs.exists(hpath) else []


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    return sorted(st.getPath().getName() for st in _entries(spark, path) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``; empty when it does not exist."""
    return sorted(st.getPath().getName() for st in _entries(spark, path) if st.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; fails if ``path`` exists."""
    sc = spark.sparkContext
    fs = sc._jvm.org.apache.hadoop.fs
    conf = sc._jsc.hadoopConfiguration()
    target, draft = fs.Path(path), fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    stream = draft.getFileSystem(conf).create(draft)
    stream.write(text.encode())
    stream.close()
    # Unlike a file system's own rename, this one never replaces a file.
    no_options = sc._gateway.new_array(fs.Options.Rename, 0)
    fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, no_options)


def input_id(spark: SparkSession, path: str) -> str:
    """A short id of the files at ``path``, which changes when they do."""
    files = sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in _entries(spark, path))
    return f"{zlib.crc32(chr(10).join(files).encode()):08x}"


def named_folder(spark: SparkSession, name: str) -> str:
    """The folder of a table or job that later runs and other sessions find by its name."""
    return f"{checkpoint_root(spark)}/recordflow/named/{name}"
