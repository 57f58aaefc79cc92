"""Streams must equal their batch twins and survive a stop and restart without double counting."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetscope.streaming import jobs as sj
from tests.conftest import data_dir
from tests.oracle import rows_of


def _land_in_parts(table_file: str, parts: int, sort_by: str | None = None) -> tuple[str, list[str]]:
    """Split a landed table into ``parts`` files (table order, or sorted); returns the landing folder and the files."""
    table = pq.read_table(table_file)
    if sort_by:
        table = table.sort_by(sort_by)
    folder = tempfile.mkdtemp(prefix="fleetscope-landing-")
    staged = []
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        part = table.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:03d}.stage")
        pq.write_table(part, path)
        staged.append(path)
    return folder, staged


def _publish(path: str) -> None:
    os.rename(path, path[: -len(".stage")] + ".parquet")


def test_hourly_online_resumes_without_double_counting(spark):
    root = data_dir("sf0.01")
    table_file = os.path.join(root, "online_samples.parquet")
    schema = spark.read.parquet(table_file).schema
    # Samples land in time order, so with the default delay nothing is late and every hour is exact.
    folder, staged = _land_in_parts(table_file, 4, sort_by="sample_time")
    out = tempfile.mkdtemp(prefix="fleetscope-stream-")
    for path in staged[:2]:
        _publish(path)
    first = sj.hourly_online_stream(spark, folder, "*.parquet", schema, out)
    assert spark.read.parquet(os.path.join(out, "sink")).count() > 0
    assert first.count() > 0
    for path in staged[2:]:
        _publish(path)
    got = sj.hourly_online_stream(spark, folder, "*.parquet", schema, out)
    batch = (
        spark.read.parquet(table_file)
        .withColumn("hour", F.date_trunc("hour", "sample_time").cast("timestamp_ntz"))
        .groupBy("hour")
        .agg(F.sum("internet_online").alias("internet"), F.sum("intranet_online").alias("intranet"),
             F.sum("gateway_online").alias("gateway"))
    )
    cols = ["hour", "internet", "intranet", "gateway"]
    assert rows_of(got.toPandas(), cols) == rows_of(batch.toPandas(), cols)


def test_status_volume_counts_each_record_once(spark):
    root = data_dir("sf0.01")
    table_file = os.path.join(root, "status_messages.parquet")
    schema = spark.read.parquet(table_file).schema
    folder, staged = _land_in_parts(table_file, 3)
    out = tempfile.mkdtemp(prefix="fleetscope-stream-")
    _publish(staged[0])
    # Repeated deliveries can land far ahead of their time, so a short delay may drop rows; a
    # long one keeps every row and the result must then equal the batch count exactly.
    sj.status_volume_stream(spark, folder, "*.parquet", schema, out, delay="1000 days", max_files=1)
    for path in staged[1:]:
        _publish(path)
    got = sj.status_volume_stream(spark, folder, "*.parquet", schema, out, delay="1000 days")
    batch = (
        spark.read.parquet(table_file)
        .groupBy(F.to_date("msg_time").alias("day"), F.upper("component").alias("component"))
        .agg(F.countDistinct("record_id").alias("messages"))
    )
    cols = ["day", "component", "messages"]
    assert rows_of(got.toPandas(), cols) == rows_of(batch.toPandas(), cols)


def test_scan_matches_process_each_file_once(spark):
    from fleetscope.operators.logs import successful_scans
    from fleetscope.sources.trace_log import parse_trace_lines

    root = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(root, "file_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="fleetscope-landing-")
    paths = sorted(r.file_path for r in lines.filter(F.col("file_path").startswith("clientlogs/")).select("file_path").distinct().collect())
    half = len(paths) // 2
    table = pq.read_table(os.path.join(root, "file_lines.parquet")).to_pandas()
    table[table.file_path.isin(paths[:half])].to_parquet(os.path.join(folder, "first.parquet"), index=False)
    out = tempfile.mkdtemp(prefix="fleetscope-stream-")
    sj.scan_matches_stream(spark, folder, "*.parquet", lines.schema, out)
    table[table.file_path.isin(paths[half:])].to_parquet(os.path.join(folder, "second.parquet"), index=False)
    sj.scan_matches_stream(spark, folder, "*.parquet", lines.schema, out)
    got = sj.scan_matches_stream(spark, folder, "*.parquet", lines.schema, out)
    records, _ = parse_trace_lines(lines)
    want = successful_scans(records)
    cols = ["host", "file_path", "line_no", "ts"]
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)


def test_inbox_backlog_stream_equals_batch_per_snapshot(spark):
    from fleetscope.operators.health import inbox_backlog

    root = data_dir("sf0.01")
    table_file = os.path.join(root, "file_lines.parquet")
    lines = spark.read.parquet(table_file)
    folder, staged = _land_in_parts(table_file, 2)
    out = tempfile.mkdtemp(prefix="fleetscope-stream-")
    _publish(staged[0])
    sj.inbox_backlog_stream(spark, folder, "*.parquet", lines.schema, out)
    _publish(staged[1])
    got = sj.inbox_backlog_stream(spark, folder, "*.parquet", lines.schema, out)
    cols = ["directory", "files"]
    for snapshot, path in enumerate(p[: -len(".stage")] + ".parquet" for p in staged):
        want = inbox_backlog(spark.read.parquet(path))
        assert rows_of(got.filter(F.col("snapshot") == snapshot).toPandas(), cols) == rows_of(want.toPandas(), cols)


def test_scan_matches_from_raw_files_landing_in_two_steps(spark):
    import pyarrow.parquet as pq

    from fleetscope.operators.logs import successful_scans
    from fleetscope.sources.trace_log import parse_trace_lines

    root = data_dir("sf0.01")
    table = pq.read_table(os.path.join(root, "file_lines.parquet")).to_pandas()
    logs = table[table.file_path.str.startswith("clientlogs/")]
    landing = tempfile.mkdtemp(prefix="fleetscope-landing-")
    staging = tempfile.mkdtemp(prefix="fleetscope-staging-")
    paths = sorted(logs.file_path.unique())

    def land(subset):
        for path in subset:
            part = logs[logs.file_path == path].sort_values("line_no")
            tmp = os.path.join(staging, path.replace("/", "_"))
            with open(tmp, "w", newline="") as fh:
                fh.write("\n".join(part.line) + "\n")
            final = os.path.join(landing, path)
            os.makedirs(os.path.dirname(final), exist_ok=True)
            os.rename(tmp, final)

    out = tempfile.mkdtemp(prefix="fleetscope-stream-")
    land(paths[: len(paths) // 2])
    sj.scan_matches_text_stream(spark, landing, out)
    land(paths[len(paths) // 2:])
    got = sj.scan_matches_text_stream(spark, landing, out)
    records, _ = parse_trace_lines(spark.createDataFrame(logs))
    want = successful_scans(records)
    cols = ["host", "file_path", "line_no", "ts"]
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)


@pytest.mark.parametrize("name", ["stream_hourly_online", "stream_status_volume", "stream_scan_matches", "stream_inbox_backlog"])
def test_streams_read_tables_in_parts(spark, tmp_path, name):
    tables = ("online_samples", "status_messages", "file_lines")
    for table in tables:
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    job = getattr(sj, name)
    whole, parts = job(spark, data_dir("sf0.001")), job(spark, str(tmp_path))
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect())) != []


def test_listings_that_land_together_are_two_snapshots(spark, tmp_path):
    for i, files in enumerate((["in/a", "in/b"], ["in/b", "in/c", "in/d"])):
        spark.createDataFrame([(f,) for f in files], "file_path string").write.parquet(f"{tmp_path}/in/listing{i}.parquet")
    found = sj.inbox_backlog_stream(spark, f"{tmp_path}/in", "*.parquet", "file_path string", f"{tmp_path}/out")
    assert sorted((r["snapshot"], r["files"]) for r in found.where("directory = 'in'").collect()) == [(0, 2), (1, 3)]
