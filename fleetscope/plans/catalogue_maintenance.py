"""Run-all catalogue maintenance: counts, decline superseded, purge obsolete and declined, counts again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.jobs.settings import AS_OF
from fleetscope.operators import updates as upd
from fleetscope.session import output_dir
from fleetscope.sources.sinks import trace_records, write_table, write_trace_log
from fleetscope.sources.tables import Fleet


def run_maintenance(revisions: DataFrame, as_of: dt.datetime, days: int = 30):
    """Returns (new catalogue, before/after counts, audit messages)."""
    before = upd.update_counts(revisions).withColumn("stage", F.lit("before"))
    declined = upd.decline_superseded(revisions, as_of, days)
    newly = declined.join(revisions.filter("declined").select("revision_id"), "revision_id", "left_anti").filter("declined")
    after_obsolete, gone_obsolete = upd.purge_obsolete(declined)
    after_declined, gone_declined = upd.purge_declined(after_obsolete)
    after = upd.update_counts(after_declined).withColumn("stage", F.lit("after"))
    counts = before.unionByName(after).select("stage", *[c for c in before.columns if c != "stage"])
    audit = (
        newly.select(F.format_string("Declined superseded update %s", "update_id").alias("m"), F.lit(1).alias("sev"))
        .unionByName(
            gone_obsolete.select(
                F.format_string("Deleted obsolete revision %d of update %d (round %d)", "revision_id", "local_update_id", "round").alias("m"),
                F.lit(1).alias("sev"),
            )
        )
        .unionByName(
            gone_declined.select(
                F.format_string("Deleted declined revision %d of update %d (round %d)", "revision_id", "local_update_id", "round").alias("m"),
                F.lit(1).alias("sev"),
            )
        )
    )
    return after_declined, counts, audit


def update_catalogue_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Run all steps, write the new catalogue snapshot and the audit log; return before/after counts."""
    catalogue, counts, audit = run_maintenance(Fleet(spark, root).update_revisions, AS_OF, 30)
    base = output_dir(spark, "catalogue_maintenance")
    write_table(catalogue, f"{base}/update_revisions")
    written = write_table(counts, f"{base}/counts")
    write_trace_log(trace_records(audit, "m", "catalogue_maintenance", "sev"), f"{base}/audit")
    return written
