"""Session settings and the shared work folder.

Jobs that write (imports, merges, restarts) keep their staged output and
commit logs under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``. It is read from the running session; nothing here
picks a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is written for: adaptive execution
# (runtime broadcast decisions, partition coalescing, skew-join splitting)
# and UTC so that dates and timestamps read the same on every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(master: str | None = None, app_name: str = "rollcall") -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when the session names none: jobs that must survive lost
    executors need a folder every executor and the driver can reach.
    """
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return str(opt.get())
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/rollcall-{purpose}-{uuid.uuid4().hex}"
