"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pin_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Feed times end in a literal 'Z'; parsing them in any other zone would
    shift stays across daylight-saving changes.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (for example to a distributed file system
    path); every executor can read what is written there.  Where it is unset, a
    new folder is recorded in the session, so later calls agree: a temporary
    one in a local session, else one under the warehouse, which all executors
    share.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="feedledger-")
        else:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/feedledger-{uuid.uuid4().hex}"
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let the queries run within drop their shuffle files as soon as they end.

    For results that are written once and read back from there: otherwise the
    files of all steps of a long job lie on the disks together.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
