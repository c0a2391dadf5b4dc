"""Where jobs keep what they write: fitted models, exports, stream progress.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so executors on any host see it and a lost executor
never takes written state with it.  Only a local-mode session without that
setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session, made the context's checkpoint folder too.

    Spark checkpoints into a fresh subfolder per context; job folders hang off
    the named folder itself, so fitted models and stream progress outlive one
    session.  Only a local session without a name gets a private folder.
    """
    sc = spark.sparkContext
    named = spark.conf.get(_CHECKPOINT_KEY, None)
    current = sc.getCheckpointDir()
    if named:
        if not current:
            sc.setCheckpointDir(named)
        return named
    if current:
        # The context's folder is <named folder>/<context id>.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="cabinlens-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder for one job's output over the warehouse folder ``tables_dir``.

    The folder name carries a digest of the warehouse path, so jobs over different
    warehouses never share fitted models or exports.  A URI is taken as it is given.
    """
    where = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    digest = hashlib.sha1(where.encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark).rstrip("/"), "cabinlens", digest, *parts])


def fresh_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A new, unused folder under :func:`job_folder` for one run of a job."""
    base = job_folder(spark, tables_dir, *parts)
    token = hashlib.sha1(os.urandom(16)).hexdigest()[:10]
    return f"{base}/run-{token}"
