"""Session helpers: the shared folder for checkpoints and job artefacts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a path every executor can reach).
    Only a local-mode session without it gets a fresh temporary folder, made
    once per session.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="roadmatch-")
        base = _LOCAL_FALLBACK[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def source_name(data_dir: str) -> str:
    """A folder name for artefacts made from a data folder: readable, and different for different paths."""
    path = data_dir.rstrip("/")
    return f"{path.replace('/', '_').replace(':', '_').strip('_')}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def artefact_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for artefacts of a named job."""
    return "/".join([shared_dir(spark), "roadmatch", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder (one per call)."""
    return artefact_path(spark, *parts, uuid.uuid4().hex)


def checkpoint(df):
    """Reliable checkpoint into the shared folder: cuts lineage and survives lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
