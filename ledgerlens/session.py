"""Session helpers: shared work folders and worker-side imports."""

from __future__ import annotations

import datetime as _dt
import sys
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that keep durable state (databases, workbooks, stream checkpoints,
    history tables) put it under this folder, which a cluster points at shared
    storage.  The session must name it; nothing falls back to a local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/ledgerlens/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package() -> None:
    """Let Python workers unpickle functions defined in this package.

    Workers may not have the package on their path when the session was started
    by another program; pickling the package by value avoids that.
    """
    from pyspark import cloudpickle

    for name, module in list(sys.modules.items()):
        if name == "ledgerlens" or name.startswith("ledgerlens."):
            try:
                cloudpickle.register_pickle_by_value(module)
            except (ValueError, TypeError):
                pass


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size bucket counts."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def parse_run_at(run_at) -> _dt.datetime:
    """Accept a ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` text as a zone-free run time."""
    if run_at is None:
        return _dt.datetime.now().replace(microsecond=0)
    if isinstance(run_at, _dt.datetime):
        return run_at.replace(tzinfo=None)
    if isinstance(run_at, _dt.date):
        return _dt.datetime(run_at.year, run_at.month, run_at.day)
    return _dt.datetime.fromisoformat(str(run_at))


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared checkpoint folder named by the session.

    Materialises ``df`` and cuts its lineage, so later stages (and retries after
    a lost executor) read the saved rows instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
