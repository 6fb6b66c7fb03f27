"""Where jobs write: the lake root, each job's own folder, and per-run scratch folders.

The lake root comes from the session: ``carelake.lake.root`` if set, else a
``carelake`` folder under the cluster's shared ``spark.checkpoint.dir``. Only a
local-mode session with neither setting gets a fresh temporary folder, which
then also becomes its checkpoint directory.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "carelake.lake.root"
ZONES = ("raw", "refined", "consumption")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="carelake-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/carelake"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the lake root's ``runs`` area."""
    return f"{lake_root(spark)}/runs/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """Where ``job`` keeps what it writes and how far it has come.

    With ``carelake.lake.root`` set, this is one fixed folder for each source, so
    a second run replaces, extends or resumes the first one's work. Without it,
    each run has a folder of its own.
    """
    if not spark.conf.get(LAKE_ROOT_CONF, None):
        return run_folder(spark, job)
    source = source_dir.rstrip("/")
    name = re.sub(r"\W+", "-", source).strip("-")
    return f"{lake_root(spark)}/jobs/{job}/{name}-{zlib.crc32(source.encode()):08x}"


def utc_now_text() -> str:
    """Current UTC time as 'YYYY-MM-DDTHH:MM:SSZ'."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
