"""Streaming monitors: hourly online gauges, daily status volume, scan completions, inbox backlog.

Every stream reads landed Parquet files with a declared schema, keeps its
progress and state in a checkpoint folder, and writes each micro-batch to a
sink folder named after the batch id (replaced only when Spark replays that
batch), so a restart after a failure neither loses nor double-counts a batch. Triggers use
``availableNow``: a run processes everything landed so far and stops.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import hour_of, ntz_literal, ts_micros
from fleetscope.jobs.health import INBOX_BACKLOG_SQL
from fleetscope.jobs.logs import TRACE_RECORDS_SQL
from fleetscope.operators.health import inbox_backlog
from fleetscope.operators.logs import successful_scans
from fleetscope.operators.update_states import count_states, latest_states, update_messages, with_titles
from fleetscope.session import state_dir
from fleetscope.sources.files import split_file_texts
from fleetscope.sources.tables import read_table
from fleetscope.sources.trace_log import parse_trace_lines

HOURLY_DELAY = "2 hours"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_paths(folder: str, pattern: str) -> str:
    """A glob for what lands in ``folder`` under ``pattern``: single files, and folders that hold a table in parts.

    A plain name gets its last letter in brackets, so that Spark takes it as a glob too and a
    folder need not exist in one form or the other.
    """
    plain = not any(c in pattern for c in "*?[{")
    return f"{folder.rstrip('/')}/{f'{pattern[:-1]}[{pattern[-1]}]' if plain else pattern}"


def landed(spark: SparkSession, folder: str, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream of Parquet files landing in ``folder``, or in table folders there, whose names match ``pattern``.

    ``max_files`` caps the files per micro-batch, so a large backlog is worked
    through in bounded batches (every file is still read).
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landed_paths(folder, pattern))


def event_time(col: str) -> F.Column:
    """A zone-less UTC wall-clock timestamp as an instant, for watermarks and windows."""
    return F.timestamp_micros(ts_micros(col))


def _batch_writer(sink: str, transform):
    """Write each micro-batch to ``sink/batch_id=N``. Spark replays a batch only when its
    commit did not reach the checkpoint; the replay then replaces that batch's own folder,
    which is what keeps the sink exactly-once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id)
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def _run(stream: DataFrame, checkpoint: str, sink: str, transform, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink, transform))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started meanwhile keep their state in RocksDB, not in the executors' heap; the session's setting is put back."""
    before = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, before)


def _read_sink(spark: SparkSession, sink: str, ddl: str) -> DataFrame:
    """The sink's batches, or an empty table of the sink's columns before the first batch."""
    try:
        return spark.read.parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], f"{ddl}, batch_id int")


def hourly_sums(samples: DataFrame) -> DataFrame:
    return samples.groupBy(hour_of("sample_time").alias("hour")).agg(
        F.sum("internet_online").alias("internet"),
        F.sum("intranet_online").alias("intranet"),
        F.sum("gateway_online").alias("gateway"),
    )


def hourly_online_stream(
    spark: SparkSession, folder: str, pattern: str, schema, out: str, delay: str = HOURLY_DELAY, max_files: int | None = None
) -> DataFrame:
    """Hourly gauge sums as samples land: finalized hours are appended to ``out/sink``.

    A tumbling one-hour window with a watermark ``delay`` behind the newest
    sample keeps state only for open hours and emits each hour once, when the
    watermark passes its end (append mode). The returned view is the finalized
    hours plus the hours still open, summed from the samples after the last
    finalized hour.
    """
    samples = landed(spark, folder, pattern, schema, max_files)
    agg = (
        samples.withColumn("_t", event_time("sample_time"))
        .withWatermark("_t", delay)
        .groupBy(F.window("_t", "1 hour"), hour_of("sample_time").alias("hour"))
        .agg(
            F.sum("internet_online").alias("internet"),
            F.sum("intranet_online").alias("intranet"),
            F.sum("gateway_online").alias("gateway"),
        )
        .drop("window")
    )
    sink = f"{out}/sink"
    _run(agg, f"{out}/checkpoint", sink, lambda b, _: b, mode="append")
    finalized = _read_sink(spark, sink, "hour timestamp_ntz, internet bigint, intranet bigint, gateway bigint").drop("batch_id")
    last = finalized.agg(F.max("hour")).first()[0]
    recent = spark.read.schema(schema).parquet(landed_paths(folder, pattern))
    if last is not None:
        recent = recent.filter(F.col("sample_time") >= ntz_literal(last + dt.timedelta(hours=1)))
    return finalized.unionByName(hourly_sums(recent))


def status_volume_stream(
    spark: SparkSession, folder: str, pattern: str, schema, out: str, delay: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Daily message counts per upper-cased component with repeated deliveries removed.

    A repeat may come long after its original, so the ids of all messages stay in the stream's state: by hash over its
    partitions, on disk in RocksDB, and in the checkpoint. With ``delay`` an id is forgotten once the newest message is
    that much later, and messages further behind may be dropped. Each micro-batch's new messages are counted and
    appended; the total per day and component is the sum over batches.
    """
    msgs = landed(spark, folder, pattern, schema, max_files)
    if delay:
        fresh = msgs.withColumn("_t", event_time("msg_time")).withWatermark("_t", delay).dropDuplicatesWithinWatermark(["record_id"])
    else:
        fresh = msgs.select("record_id", "msg_time", "component").dropDuplicates(["record_id"])

    def count_batch(batch: DataFrame, _):
        return batch.groupBy(F.to_date("msg_time").alias("day"), F.upper("component").alias("component")).agg(
            F.count(F.lit(1)).alias("messages")
        )

    sink = f"{out}/sink"
    with _state_on_disk(spark):
        _run(fresh, f"{out}/checkpoint", sink, count_batch, mode="append")
    return _read_sink(spark, sink, "day date, component string, messages bigint").groupBy("day", "component").agg(F.sum("messages").alias("messages"))


def update_compliance_stream(spark: SparkSession, folder: str, pattern: str, schema, out: str, max_files: int | None = None) -> DataFrame:
    """Devices per update and reported state (see ``operators.update_states``) as state messages land, in any order.

    The stream keeps the latest message of every device and update as keyed state and writes each one that changed.
    Of what was written, the latest again replaces the earlier ones, so a device counts once, in its last state.
    """
    latest = latest_states(update_messages(landed(spark, folder, pattern, schema, max_files)))
    sink = f"{out}/sink"
    with _state_on_disk(spark):
        _run(latest, f"{out}/checkpoint", sink, lambda b, _: b, mode="update")
    rows = _read_sink(spark, sink, "update_id string, machine_id bigint, message_time timestamp_ntz, state_id int")
    return count_states(latest_states(rows))


def scan_matches_stream(spark: SparkSession, folder: str, pattern: str, schema, out: str, max_files: int | None = None) -> DataFrame:
    """Scan-completion records as trace-log files land (each landed file carries whole logs)."""
    lines = landed(spark, folder, pattern, schema, max_files)

    def scans(batch: DataFrame, _):
        records, _ = parse_trace_lines(batch)
        return successful_scans(records)

    sink = f"{out}/sink"
    _run(lines, f"{out}/checkpoint", sink, scans, mode="append")
    rows = _read_sink(spark, sink, "host string, file_path string, line_no bigint, ts timestamp_ntz")
    return rows.select("host", "file_path", "line_no", "ts")


def scan_matches_text_stream(spark: SparkSession, folder: str, out: str, pattern: str = "*.log") -> DataFrame:
    """Scan-completion records from raw trace-log files landing under ``folder``.

    Files are read whole (one row per file), so a record never straddles two
    micro-batches; each batch is split into numbered lines and parsed like the
    landed-lines table. Paths are reported relative to ``folder``.
    """
    files = spark.readStream.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern).select(
        F.col("_metadata.file_path").alias("_full"), "value"
    )

    def scans(batch: DataFrame, _):
        lines = split_file_texts(batch, folder)
        records, _ = parse_trace_lines(lines, prefix="")
        return successful_scans(records)

    sink = f"{out}/sink"
    _run(files, f"{out}/checkpoint", sink, scans, mode="append")
    rows = _read_sink(spark, sink, "host string, file_path string, line_no bigint, ts timestamp_ntz")
    return rows.select("host", "file_path", "line_no", "ts")


def inbox_backlog_stream(spark: SparkSession, folder: str, pattern: str, schema, out: str, max_files: int | None = None) -> DataFrame:
    """File counts per directory for each landed listing, numbered from 0 in the order of arrival.

    A listing is one file, or one ``*.parquet`` folder of parts, however many land between two runs.
    """
    table_folder = F.regexp_extract("_metadata.file_path", r"^(.*\.parquet)/[^/]*$", 1)
    source = F.coalesce(F.nullif(table_folder, F.lit("")), "_metadata.file_path")
    listing = landed(spark, folder, pattern, schema, max_files).select("file_path", source.alias("listing"))
    sink = f"{out}/sink"
    _run(listing, f"{out}/checkpoint", sink, lambda b, _: inbox_backlog(b, ("listing",)), mode="append")
    rows = _read_sink(spark, sink, "listing string, directory string, files bigint")
    arrivals = rows.select("batch_id", "listing").distinct()
    arrivals = arrivals.withColumn("snapshot", F.row_number().over(Window.orderBy("batch_id", "listing")) - 1)
    return rows.join(arrivals, ["batch_id", "listing"]).select("snapshot", "directory", "files")


def _state_dir(spark: SparkSession, name: str, root: str) -> str:
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return state_dir(spark, f"{name}/{tag}")


def stream_hourly_online(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "online_samples").schema
    return hourly_online_stream(spark, root, "online_samples.parquet", schema, _state_dir(spark, "hourly_online", root))


STREAM_HOURLY_ONLINE_SQL = """
SELECT date_trunc('hour', sample_time) AS hour, CAST(sum(internet_online) AS BIGINT) AS internet,
  CAST(sum(intranet_online) AS BIGINT) AS intranet, CAST(sum(gateway_online) AS BIGINT) AS gateway
FROM online_samples GROUP BY 1
"""


def stream_status_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily status messages per component as they land; none is dropped as late."""
    schema = read_table(spark, root, "status_messages").schema
    return status_volume_stream(spark, root, "status_messages.parquet", schema, _state_dir(spark, "status_volume_by_id", root))


STREAM_STATUS_VOLUME_SQL = """
SELECT CAST(msg_time AS DATE) AS day, upper(component) AS component, count(DISTINCT record_id) AS messages
FROM status_messages GROUP BY 1, 2
"""


def stream_update_compliance(spark: SparkSession, root: str) -> DataFrame:
    """The update compliance report, kept up to date as state messages land."""
    schema = read_table(spark, root, "state_messages").schema
    counts = update_compliance_stream(spark, root, "state_messages.parquet", schema, _state_dir(spark, "update_compliance", root))
    return with_titles(counts, read_table(spark, root, "update_revisions"))


def stream_scan_matches(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "file_lines").schema
    return scan_matches_stream(spark, root, "file_lines.parquet", schema, _state_dir(spark, "scan_matches", root))


STREAM_SCAN_MATCHES_SQL = f"""
SELECT host, file_path, line_no, ts FROM ({TRACE_RECORDS_SQL})
WHERE contains(lower(message), 'successfully completed scan.')
"""


def stream_inbox_backlog(spark: SparkSession, root: str) -> DataFrame:
    schema = read_table(spark, root, "file_lines").schema
    return inbox_backlog_stream(spark, root, "file_lines.parquet", schema, _state_dir(spark, "inbox_backlog", root))


# The whole landed-lines table is one listing, hence one snapshot.
STREAM_INBOX_BACKLOG_SQL = f"SELECT 0 AS snapshot, directory, files FROM ({INBOX_BACKLOG_SQL})"
