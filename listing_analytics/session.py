"""Spark session settings and shared storage locations.

``build_session`` gives the settings every job here expects: UTC session time
(timestamps hold UTC instants), adaptive execution with skew-join splitting and
partition coalescing, and no web UI. ``shared_root`` names the folder that
lineage cuts and published tables go to: the cluster's ``spark.checkpoint.dir``
unless ``spark.listing_analytics.root`` overrides it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROOT_CONF = "spark.listing_analytics.root"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",  # also where a split costs another shuffle, as in chained joins
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "listing_analytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(conf)
    return (sc.getCheckpointDir() or conf).rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """Folder for published tables: ``spark.listing_analytics.root`` or the checkpoint folder."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/listing_analytics"


def new_run_id() -> str:
    """A fresh id for one attempt of a job; attempts never share output folders."""
    return uuid.uuid4().hex
