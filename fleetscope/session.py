"""Session helpers: checkpoint and output locations, session construction."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.fleetscope.outputDir"
RUN_ID_CONF = "spark.fleetscope.runId"
DROP_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None) -> SparkSession:
    """A session for command-line runs, with the master and the shuffle settings that ``spark-submit`` was given."""
    builder = SparkSession.builder.master(master) if master else SparkSession.builder
    return (
        builder.appName("fleetscope")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster must name ``spark.checkpoint.dir``; only a local session gets a
    fresh private folder when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="fleetscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _output_base(spark: SparkSession) -> str:
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        # Not the checkpoint folder itself: Spark gives each session a new one inside the configured folder.
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
        base = shared.rstrip("/") + "/fleetscope-output"
        spark.conf.set(OUTPUT_DIR_CONF, base)
    return base.rstrip("/")


def run_id(spark: SparkSession) -> str:
    """One id per session, so each run writes its own folders and never replaces an earlier run's."""
    current = spark.conf.get(RUN_ID_CONF, None)
    if not current:
        current = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        spark.conf.set(RUN_ID_CONF, current)
    return current


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the tables of one call of a batch job: ``<outputDir>/run=<id>/<call>/<name>``.

    The base is ``spark.fleetscope.outputDir``, or a folder beside the checkpoints. As each call has a folder of
    its own, results returned by earlier calls stay readable.
    """
    return f"{_output_base(spark)}/run={run_id(spark)}/{uuid.uuid4().hex[:12]}/{name}"


def reports_dir(spark: SparkSession) -> str:
    """The folder of dated reports, shared by all runs: a report replaces an earlier one of its name."""
    return f"{_output_base(spark)}/reports"


def state_dir(spark: SparkSession, name: str) -> str:
    """A stable folder for a stream's checkpoint and sink, shared by every run so streams resume."""
    return f"{_output_base(spark)}/streams/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_and_shuffles(df: DataFrame) -> DataFrame:
    """As ``cut_lineage``; the shuffle files behind the result, which nothing reads again, go at once."""
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES_CONF)
    conf.set(DROP_SHUFFLES_CONF, "true")
    try:
        # A new DataFrame, as the setting counts when one is made.
        return cut_lineage(df.select("*"))
    finally:
        conf.set(DROP_SHUFFLES_CONF, before)
