"""Session helpers: building a session and finding a shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kirana",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on: joins against dimension tables become
    broadcasts only when the measured shuffle output is small, and skewed
    partitions (one buyer or product with a large share of rows) are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a fresh folder under the session's shared checkpoint folder.

    Jobs that materialise intermediate tables or outputs write here. The
    base comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a private
    temporary base, because a machine-local folder is not visible to
    executors on a cluster.
    """
    base = _checkpoint_base(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """A folder under the shared checkpoint folder named for ``purpose`` and
    the input it is made from, so that rerunning a job on the same input
    replaces its previous output instead of adding a copy."""
    base = _checkpoint_base(spark)
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{purpose}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; return it."""
    return _checkpoint_base(spark)


def _checkpoint_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="kirana-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base
