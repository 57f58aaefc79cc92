"""Update catalogue jobs over the revision table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.jobs.settings import AS_OF
from fleetscope.operators import updates as upd
from fleetscope.session import output_dir
from fleetscope.sources.sinks import trace_records, write_table, write_trace_log
from fleetscope.sources.tables import Fleet

SUPERSEDED_AGE_DAYS = 30


def update_counts(spark: SparkSession, root: str) -> DataFrame:
    return upd.update_counts(Fleet(spark, root).update_revisions)


UPDATE_COUNTS_SQL = """
WITH u AS (
  SELECT local_update_id, bool_or(declined) AS d, bool_or(is_superseded) AS s, bool_or(is_obsolete) AS o
  FROM update_revisions GROUP BY 1)
SELECT count(*) AS total, count(*) FILTER (WHERE NOT d) AS live, count(*) FILTER (WHERE s) AS superseded,
  count(*) FILTER (WHERE s AND NOT d) AS superseded_not_declined, count(*) FILTER (WHERE d) AS declined,
  count(*) FILTER (WHERE s AND d) AS superseded_declined, count(*) FILTER (WHERE o) AS obsolete
FROM u
"""

_CANDIDATE = (
    "is_latest_revision AND is_superseded AND NOT declined AND creation_date < "
    f"TIMESTAMP '{AS_OF.isoformat(sep=' ')}' - INTERVAL {SUPERSEDED_AGE_DAYS} DAY"
)


def superseded_decline_candidates(spark: SparkSession, root: str) -> DataFrame:
    return upd.superseded_decline_candidates(Fleet(spark, root).update_revisions, AS_OF, SUPERSEDED_AGE_DAYS)


SUPERSEDED_DECLINE_CANDIDATES_SQL = f"""
SELECT revision_id, update_id, local_update_id, title, details_creation_date AS created
FROM update_revisions WHERE {_CANDIDATE}
"""


def decline_superseded(spark: SparkSession, root: str) -> DataFrame:
    """Decline old superseded updates; writes the new catalogue and an audit log of declined updates."""
    revisions = Fleet(spark, root).update_revisions
    after = upd.decline_superseded(revisions, AS_OF, SUPERSEDED_AGE_DAYS)
    base = output_dir(spark, "decline_superseded")
    written = write_table(after, f"{base}/update_revisions")
    declined = upd.superseded_candidates(revisions, AS_OF, SUPERSEDED_AGE_DAYS).select(
        F.concat_ws(" ", F.lit("Superseded and out of use:"), "update_id", "title", F.lit("of"), "details_creation_date").alias("m"),
        F.lit(1).alias("sev"),
    )
    write_trace_log(trace_records(declined, "m", "decline_superseded", "sev"), f"{base}/audit")
    return written.select("revision_id", "local_update_id", "declined")


DECLINE_SUPERSEDED_SQL = f"""
WITH c AS (SELECT DISTINCT local_update_id FROM update_revisions WHERE {_CANDIDATE})
SELECT revision_id, local_update_id, declined OR local_update_id IN (SELECT local_update_id FROM c) AS declined
FROM update_revisions
"""


def blocked_deletions(spark: SparkSession, root: str) -> DataFrame:
    return upd.blocked_deletions(Fleet(spark, root).update_revisions)


BLOCKED_DELETIONS_SQL = """
WITH e AS (
  SELECT unnest(bundled_revision_ids) AS child FROM update_revisions
  UNION ALL SELECT unnest(prerequisite_revision_ids) FROM update_revisions),
t AS (SELECT DISTINCT local_update_id FROM update_revisions WHERE is_obsolete)
SELECT t.local_update_id,
  EXISTS (SELECT 1 FROM update_revisions r JOIN e ON e.child = r.revision_id WHERE r.local_update_id = t.local_update_id) AS blocked
FROM t
"""


def plan_update_deletion(spark: SparkSession, root: str) -> DataFrame:
    """Revisions the first purge round would delete for the unblocked obsolete updates."""
    revisions = Fleet(spark, root).update_revisions
    return upd.plan_update_deletion(revisions, upd.obsolete_targets(revisions))


def purge_obsolete_updates(spark: SparkSession, root: str) -> DataFrame:
    """Purge obsolete updates until nothing changes; writes and returns the new catalogue."""
    after, _ = upd.purge_obsolete(Fleet(spark, root).update_revisions)
    return write_table(after, output_dir(spark, "purge_obsolete/update_revisions"))


def purge_declined_updates(spark: SparkSession, root: str) -> DataFrame:
    """Purge declined updates under the same guards; writes the catalogue, returns the titles removed."""
    after, deleted = upd.purge_declined(Fleet(spark, root).update_revisions)
    write_table(after, output_dir(spark, "purge_declined/update_revisions"))
    return deleted.select("local_update_id", "update_id", "title").distinct()


def prerequisite_closure(spark: SparkSession, root: str) -> DataFrame:
    return upd.prerequisite_closure(Fleet(spark, root).update_revisions)


PREREQUISITE_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT x.src, x.dst
  FROM (SELECT revision_id AS src, unnest(prerequisite_revision_ids) AS dst FROM update_revisions) x
  WHERE x.dst IN (SELECT revision_id FROM update_revisions)),
p(src, dst, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT p.src, e.dst, p.hops + 1 FROM p JOIN e ON e.src = p.dst
  WHERE p.hops < (SELECT count(*) FROM update_revisions)),
s AS (SELECT src, dst, min(hops) AS h FROM p GROUP BY 1, 2),
a AS (SELECT src, count(*) AS needs, max(h) AS depth FROM s GROUP BY 1)
SELECT r.revision_id, CAST(coalesce(a.needs, 0) AS BIGINT) AS needs, CAST(coalesce(a.depth, 0) AS INTEGER) AS depth
FROM update_revisions r LEFT JOIN a ON a.src = r.revision_id
"""
