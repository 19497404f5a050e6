"""Spark session helpers and the shared work folder.

Jobs that cut lineage, keep progress or write intermediate tables do so under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; it is read from the session and only filled in here
when the session runs in local mode and nobody set it.
"""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pagesift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="pagesift-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


# Runtime setting naming a sub-folder for this session's work, so that one run
# (for example a timing run) neither sees nor reuses the results of another.
WORK_NAMESPACE = "pagesift.work.namespace"


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for one job's outputs.

    With ``fresh`` every call gets a new sub-folder path (not yet created), so
    concurrent or repeated runs never overwrite each other; otherwise the path
    is stable, which is what resumable jobs need.
    """
    namespace = spark.conf.get(WORK_NAMESPACE, "") or ""
    path = "/".join([checkpoint_root(spark), "pagesift", *([namespace] if namespace else []), *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


@functools.lru_cache(maxsize=1)
def _code_digest() -> str:
    """Digest of this package's source, so results of older code are never reused."""
    digest = hashlib.sha1()
    root = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as handle:
                digest.update(name.encode() + handle.read())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of input files' paths, sizes and modification times.

    Intermediate results keyed by it are reused while the inputs and this
    package's code stay the same, and recomputed as soon as either changes.
    """
    sc = spark.sparkContext
    Path = sc._jvm.org.apache.hadoop.fs.Path
    conf = sc._jsc.hadoopConfiguration()
    digest = hashlib.sha1(_code_digest().encode())
    for path in sorted(paths):
        p = Path(path)
        fs = p.getFileSystem(conf)
        found, files = [], fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}\n")
        digest.update("".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


def lasting_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder where a job over one data folder keeps its tables and progress from run to run."""
    return work_dir(spark, name, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16], fresh=False)


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(sf_dir, name))
