"""Where jobs keep their written tables, checkpoints and reports.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
folder of its own; a cluster session without it is refused, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tripflow.sources.paths import filesystem

_OWN_DIRS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _OWN_DIRS:
        return _OWN_DIRS[app]
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder that every "
            "executor can reach, so set it to shared storage"
        )
    own = tempfile.mkdtemp(prefix="tripflow-")
    spark.sparkContext.setCheckpointDir(own)
    _OWN_DIRS[app] = own
    return own


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for the outputs of one job."""
    return "/".join([shared_dir(spark), "tripflow", *parts])


def job_output_dir(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """The outputs of ``job`` run over ``source``.  Each input gets its own
    folder, and one that was replaced counts as another input, so a resumed job
    never returns results of tables that are gone."""
    return output_dir(spark, job, source_tag(spark, source), *parts)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, named by its start, so that a rerun
    leaves the results of earlier runs readable."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return output_dir(spark, job, f"{started}-{uuid.uuid4().hex[:8]}")


def source_tag(spark: SparkSession, source: str) -> str:
    """A short tag of an input location and of the files there now (their
    names, lengths and modification times)."""
    fs, root, _ = filesystem(spark, source)
    seen = [str(fs.makeQualified(root))]
    folders = [root] if fs.exists(root) else []
    while folders:
        for status in sorted(fs.listStatus(folders.pop()), key=lambda s: str(s.getPath())):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(seen).encode()).hexdigest()[:12]
