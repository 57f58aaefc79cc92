"""Update catalogue upkeep: counts, superseded declines, guarded deletion of updates.

The catalogue is one row per revision; bundle and prerequisite edges are
arrays on the parent revision. Mutations never change the input: they return
the new catalogue state, which callers write as a new snapshot.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import ntz_literal, trimmed_folded
from fleetscope.operators.graphs import reachable_from, shortest_hops
from fleetscope.session import cut_lineage


def revision_edges(revisions: DataFrame) -> DataFrame:
    """(parent, child, kind) for every bundled and prerequisite id listed on a revision."""
    bundle = revisions.select(F.col("revision_id").alias("parent"), F.explode("bundled_revision_ids").alias("child")).withColumn(
        "kind", F.lit("bundle")
    )
    prereq = revisions.select(
        F.col("revision_id").alias("parent"), F.explode("prerequisite_revision_ids").alias("child")
    ).withColumn("kind", F.lit("prerequisite"))
    return bundle.unionByName(prereq).filter(F.col("child").isNotNull())


def update_counts(revisions: DataFrame) -> DataFrame:
    """One row of counts of distinct updates (an update's flags repeat on each revision)."""
    per_update = revisions.groupBy("local_update_id").agg(
        F.bool_or("declined").alias("d"), F.bool_or("is_superseded").alias("s"), F.bool_or("is_obsolete").alias("o")
    )
    return per_update.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("d")).alias("live"),
        F.count_if(F.col("s")).alias("superseded"),
        F.count_if(F.col("s") & ~F.col("d")).alias("superseded_not_declined"),
        F.count_if(F.col("d")).alias("declined"),
        F.count_if(F.col("s") & F.col("d")).alias("superseded_declined"),
        F.count_if(F.col("o")).alias("obsolete"),
    )


def check_age_days(days) -> int:
    if isinstance(days, bool) or not isinstance(days, int) or not 1 <= days <= 99:
        raise ValueError(f"days must be an integer from 1 to 99, got {days!r}")
    return days


def superseded_candidates(revisions: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Latest revisions that are superseded, not declined and created strictly before ``as_of - days``."""
    cutoff = ntz_literal(as_of - dt.timedelta(days=check_age_days(days)))
    return revisions.filter(
        F.col("is_latest_revision") & F.col("is_superseded") & ~F.col("declined") & (F.col("creation_date") < cutoff)
    )


def superseded_decline_candidates(revisions: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Dry run of the superseded decline, oldest first; ``created`` is the public-view date."""
    return (
        superseded_candidates(revisions, as_of, days)
        .orderBy("creation_date", "revision_id")
        .select("revision_id", "update_id", "local_update_id", "title", F.col("details_creation_date").alias("created"))
    )


def decline_superseded(revisions: DataFrame, as_of: dt.datetime, days: int = 30, dry_run: bool = False) -> DataFrame:
    """New catalogue: every revision of an update with a candidate revision is declined.

    With ``dry_run`` nothing changes and the candidates are returned, oldest first.
    """
    if dry_run:
        return superseded_decline_candidates(revisions, as_of, days)
    hit = superseded_candidates(revisions, as_of, days).select("local_update_id").distinct().withColumn("_hit", F.lit(True))
    return (
        revisions.join(hit, "local_update_id", "left")
        .withColumn("declined", F.col("declined") | F.coalesce("_hit", F.lit(False)))
        .drop("_hit")
        .select(*revisions.columns)
    )


def decline_updates(revisions: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """New catalogue with the updates named by GUID declined (case-insensitive, outer blanks ignored).

    ``ids`` is a list of GUID texts or a DataFrame with an ``update_id`` column.
    """
    if isinstance(ids, DataFrame):
        keys = ids.select(trimmed_folded("update_id").alias("_k")).distinct().withColumn("_hit", F.lit(True))
        marked = revisions.withColumn("_k", trimmed_folded("update_id")).join(keys, "_k", "left")
        hit = F.coalesce("_hit", F.lit(False))
    else:
        wanted = sorted({i.strip().lower() for i in ids if i is not None})
        marked = revisions
        hit = F.coalesce(trimmed_folded("update_id").isin(wanted), F.lit(False))
    return marked.withColumn("declined", F.col("declined") | hit).select(*revisions.columns)


def blocked_deletions(revisions: DataFrame, targets: DataFrame | None = None, edges: DataFrame | None = None) -> DataFrame:
    """Per target update: blocked when any of its revisions is the child end of any edge."""
    if targets is None:
        targets = revisions.filter("is_obsolete").select("local_update_id").distinct()
    if edges is None:
        edges = revision_edges(revisions)
    pointed = edges.select(F.col("child").alias("revision_id")).distinct().withColumn("_p", F.lit(True))
    revs = revisions.select("local_update_id", "revision_id").join(targets, "local_update_id", "left_semi")
    flags = revs.join(pointed, "revision_id", "left").groupBy("local_update_id").agg(
        F.bool_or(F.coalesce("_p", F.lit(False))).alias("blocked")
    )
    return targets.select("local_update_id").join(flags, "local_update_id", "left").select(
        "local_update_id", F.coalesce("blocked", F.lit(False)).alias("blocked")
    )


def _guard_columns(revisions: DataFrame) -> DataFrame:
    """What the deletion guards look at, without titles and lists."""
    return revisions.select("revision_id", "local_update_id", "explicitly_deployable", "update_type", "is_locally_published")


def plan_update_deletion(revisions: DataFrame, targets: DataFrame, closure: bool = False) -> DataFrame:
    """Revisions to delete for the unblocked ``targets`` (column ``local_update_id``), pooled.

    Candidates: the targets' own revisions, their non-deployable bundled
    children (one hop) and, when any target is locally published, every
    locally published Category prerequisite. A candidate is spared when a
    revision outside the candidates points to it, and then every candidate
    below a spared one (edges from a higher to a lower id; all edges with
    ``closure``) is spared too. The rest is deleted.
    """
    return _plan_deletion(cut_lineage(_guard_columns(revisions)), cut_lineage(revision_edges(revisions)), targets, closure)


def _plan_deletion(revs: DataFrame, edges: DataFrame, targets: DataFrame, closure: bool = False) -> DataFrame:
    """``plan_update_deletion`` over narrow tables of revisions and edges.

    Intermediates used several times are checkpointed: they are read back instead of recomputed, and their file sizes let the
    planner broadcast the small ones.
    """
    reuse = cut_lineage
    blocked = blocked_deletions(revs, targets.select("local_update_id").distinct(), edges)
    unblocked = blocked.filter(~F.col("blocked")).select("local_update_id")
    own = reuse(revs.join(unblocked, "local_update_id", "left_semi"))
    own_ids = own.select("revision_id")
    bundled = (
        edges.filter(F.col("kind") == "bundle")
        .join(own_ids.withColumnRenamed("revision_id", "parent"), "parent", "left_semi")
        .select(F.col("child").alias("revision_id"))
        .join(revs.filter(~F.col("explicitly_deployable")).select("revision_id"), "revision_id", "left_semi")
    )
    candidates = own_ids.unionByName(bundled)
    if own.filter("is_locally_published").limit(1).count() > 0:
        local_categories = (
            edges.filter(F.col("kind") == "prerequisite")
            .select(F.col("child").alias("revision_id"))
            .join(
                revs.filter(F.col("is_locally_published") & (F.col("update_type") == "Category")).select("revision_id"),
                "revision_id",
                "left_semi",
            )
        )
        candidates = candidates.unionByName(local_categories)
    candidates = reuse(candidates.distinct())
    cand_parent = candidates.withColumnRenamed("revision_id", "parent")
    cand_child = candidates.withColumnRenamed("revision_id", "child")
    inner = edges.join(cand_child, "child", "left_semi")
    spared_seed = inner.join(cand_parent, "parent", "left_anti").select(F.col("child").alias("node")).distinct()
    down = inner.join(cand_parent, "parent", "left_semi")
    if not closure:
        down = down.filter(F.col("parent") > F.col("child"))
    spared = reachable_from(spared_seed, down.select(F.col("parent").alias("src"), F.col("child").alias("dst")))
    doomed = candidates.join(spared.withColumnRenamed("node", "revision_id"), "revision_id", "left_anti")
    return doomed.join(revs.select("revision_id", "local_update_id"), "revision_id", "inner")


def purge_updates(revisions: DataFrame, select_targets: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Delete the selected updates under the deletion guards, round after round, until nothing changes.

    Returns (new catalogue, deleted revisions with the round they went in). The rounds work on narrow tables: ids and flags of the
    revisions left, and the edges between them. A deleted revision's edges go with it, which is what frees
    the next round's updates. The catalogue itself is read once more at the end, to apply all deletions together.
    Each round is checkpointed, so a lost executor re-reads a round, not the whole history. Every round
    deletes at least one revision, so the loop ends after at most as many rounds as there are revisions.
    """
    revs, edges = cut_lineage(_guard_columns(revisions)), cut_lineage(revision_edges(revisions))
    targets = cut_lineage(select_targets(revisions))
    rounds = revs.select("revision_id", F.lit(0).alias("round")).limit(0)
    for round_no in itertools.count(1):
        plan = cut_lineage(_plan_deletion(revs, edges, targets).select("revision_id", F.lit(round_no).alias("round")))
        if plan.isEmpty():
            break
        rounds = rounds.unionByName(plan)
        revs = cut_lineage(revs.join(plan, "revision_id", "left_anti"))
        edges = cut_lineage(edges.join(plan.withColumnRenamed("revision_id", "parent"), "parent", "left_anti"))
    deleted = cut_lineage(revisions.join(rounds, "revision_id"))
    return without_edges_to(revisions.join(rounds, "revision_id", "left_anti"), deleted), deleted


def without_edges_to(revisions: DataFrame, deleted: DataFrame) -> DataFrame:
    """``revisions`` whose bundled and prerequisite lists no longer name a deleted revision."""
    gone = deleted.select(F.col("revision_id").alias("child")).distinct()
    dangling = revision_edges(revisions).join(gone, "child").groupBy("parent").agg(F.collect_set("child").alias("_gone"))
    joined = revisions.join(dangling, revisions["revision_id"] == dangling["parent"], "left").drop("parent")
    kept = lambda c: F.when(F.col("_gone").isNull(), F.col(c)).otherwise(F.filter(c, lambda r: ~F.array_contains("_gone", r)))
    return joined.withColumns({c: kept(c) for c in ("bundled_revision_ids", "prerequisite_revision_ids")}).drop("_gone")


def obsolete_targets(revisions: DataFrame) -> DataFrame:
    return revisions.filter("is_obsolete").select("local_update_id").distinct()


def declined_targets(revisions: DataFrame) -> DataFrame:
    return revisions.filter("declined").select("local_update_id").distinct()


def purge_obsolete(revisions: DataFrame, obsolete: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Purge the obsolete updates: those flagged in the catalogue, or the ``local_update_id`` list given."""
    if obsolete is None:
        return purge_updates(revisions, obsolete_targets)
    listed = obsolete.select("local_update_id").distinct()
    return purge_updates(revisions, lambda current: current.select("local_update_id").distinct().join(listed, "local_update_id", "left_semi"))


def purge_declined(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    return purge_updates(revisions, declined_targets)


def prerequisite_closure(revisions: DataFrame) -> DataFrame:
    """Per revision: distinct revisions needed directly or transitively, and the deepest shortest path."""
    ids = revisions.select("revision_id")
    edges = (
        revisions.select(F.col("revision_id").alias("src"), F.explode("prerequisite_revision_ids").alias("dst"))
        .join(ids.withColumnRenamed("revision_id", "dst"), "dst", "left_semi")
    )
    reach = shortest_hops(edges)
    stats = reach.groupBy(F.col("src").alias("revision_id")).agg(
        F.count(F.lit(1)).alias("needs"), F.max("hops").alias("depth")
    )
    return ids.join(stats, "revision_id", "left").select(
        "revision_id",
        F.coalesce("needs", F.lit(0)).cast("bigint").alias("needs"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
    )


def purge_sync_history(events: DataFrame) -> DataFrame:
    """Events left after deleting synchronisation events (namespace 2; ids 381, 382, 384, 386, 387, 389).

    A row with a NULL namespace or id survives.
    """
    doomed = (F.col("event_namespace_id") == 2) & F.col("event_id").isin(381, 382, 384, 386, 387, 389)
    return events.filter(~F.coalesce(doomed, F.lit(False)))
