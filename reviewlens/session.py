"""Session helpers: building a session for command-line use and locating
the shared folder that holds checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC rendering of review
# times and adaptive execution for runtime join and skew decisions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "reviewlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with this package's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; on a
    cluster the setting is required, because executors must share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reviewlens-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/reviewlens/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with the local file system."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of its path."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder through the Hadoop file system of its path."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, none if it does not exist; hidden files are left out."""
    hpath, fs = _hadoop_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [n for n in names if n[0] not in "._"]


def _draft(spark: SparkSession, path: str, text: str):
    """A hidden file beside ``path`` with ``text``; the Hadoop paths of the draft and of ``path``."""
    target, fs = _hadoop_path(spark, path)
    draft, _ = _hadoop_path(spark, f"{target.getParent()}/_{target.getName()}-{uuid.uuid4().hex[:12]}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    return draft, target, fs


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that readers see whole or not at all. An
    existing file stays as it is; returns whether this call made the file."""
    draft, target, fs = _draft(spark, path, text)
    made = not fs.exists(target) and fs.rename(draft, target)
    if not made:
        fs.delete(draft, False)
    return bool(made)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step, in place of an earlier one."""
    draft, target, _ = _draft(spark, path, text)
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(draft, target, options)
