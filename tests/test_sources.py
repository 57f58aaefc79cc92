"""Round trips for the raw-file readers."""

import json
import os
import tempfile

from fleetscope.sources import files
from fleetscope.sources.snapshots import split_snapshots


def test_landed_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-landed-")
    # Invented log lines for the test, including an empty line and a Windows line break.
    content = {
        "clientlogs/H1/a.log": ["first", "", "third\r", "last"],
        "iislogs/mp1/u_ex1.log": ["#Fields: date time", "2026-05-01 00:00:00"],
    }
    for rel, lines in content.items():
        os.makedirs(os.path.join(folder, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(folder, rel), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted((r.file_path, r.line_no, r.line) for r in files.read_landed_lines(spark, folder).collect())
    want = sorted(
        (rel, i + 1, line.rstrip("\r")) for rel, lines in content.items() for i, line in enumerate(lines)
    )
    assert got == want


def test_snapshot_files_keep_properties_text(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-snap-")
    # Invented snapshot deliveries: one good, one system class, one truncated object.
    rows = [
        {"machine_id": 1, "namespace": "root\\cimv2", "class_name": "PnPEntity", "collected_at": "2026-06-01T00:00:00",
         "properties": {"Name": "x", "ConfigManagerErrorCode": 22}},
        {"machine_id": 1, "namespace": "root\\cimv2", "class_name": "__NAMESPACE", "collected_at": "2026-06-01T00:00:00",
         "properties": {"Name": "ms_409"}},
        {"machine_id": 2, "namespace": "root\\cimv2", "class_name": "PnPEntity", "collected_at": "2026-06-01T00:00:00",
         "properties": "{\"Name\": "},
    ]
    with open(os.path.join(folder, "part.json"), "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")
    snaps = files.read_snapshot_files(spark, folder)
    good, bad = split_snapshots(snaps)
    assert [json.loads(r.properties)["ConfigManagerErrorCode"] for r in good.collect()] == [22]
    assert [r.machine_id for r in bad.collect()] == [2]


def test_device_list_with_and_without_header(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-csv-")
    with open(os.path.join(folder, "headed.csv"), "w") as fh:
        fh.write("ComputerName,MAC\n pc01 ,02:00:00:00:00:01\npc02,\n")
    with open(os.path.join(folder, "plain.csv"), "w") as fh:
        fh.write("pc03\n pc04\n")
    headed = sorted((r.computer_name, r.mac) for r in files.read_device_list(spark, os.path.join(folder, "headed.csv")).collect())
    assert headed == [("pc01", "02:00:00:00:00:01"), ("pc02", None)]
    plain = sorted(r.computer_name for r in files.read_device_list(spark, os.path.join(folder, "plain.csv"), header=False).collect())
    assert plain == ["pc03", "pc04"]


def test_list_files_counts_without_contents(spark):
    folder = tempfile.mkdtemp(prefix="fleetscope-inbox-")
    for rel in ["a/x.sms", "a/b/y.sms", "c/z.sms"]:
        os.makedirs(os.path.join(folder, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(folder, rel), "w") as fh:
            fh.write("x")
    listed = files.list_files(spark, folder)
    assert listed.count() == 3


def test_raw_log_files_parse_like_landed_lines(spark):
    import pyarrow.parquet as pq

    from fleetscope.sources.trace_log import parse_trace_lines
    from fleetscope.sources.web_log import parse_web_lines
    from tests.conftest import data_dir
    from tests.oracle import rows_of

    table = pq.read_table(os.path.join(data_dir("sf0.01"), "file_lines.parquet")).to_pandas()
    logs = table[table.file_path.str.startswith(("clientlogs/", "iislogs/"))]
    folder = tempfile.mkdtemp(prefix="fleetscope-raw-")
    for path, part in logs.groupby("file_path"):
        full = os.path.join(folder, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as fh:
            fh.write("\n".join(part.sort_values("line_no").line) + "\n")
    raw = files.read_landed_lines(spark, folder)
    landed = spark.createDataFrame(logs)
    raw_records, _ = parse_trace_lines(raw)
    table_records, _ = parse_trace_lines(landed)
    cols = raw_records.columns
    assert rows_of(raw_records.toPandas(), cols) == rows_of(table_records.toPandas(), cols)
    raw_requests, _, _ = parse_web_lines(raw)
    table_requests, _, _ = parse_web_lines(landed)
    cols = raw_requests.columns
    assert rows_of(raw_requests.toPandas(), cols) == rows_of(table_requests.toPandas(), cols)


def test_only_whole_json_objects_are_snapshots(spark):
    # Deliberately broken properties, made up for the test.
    texts = ['{"a": 1}', ' {"a": {"b": 2}} ', "{}", '{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", "[]", "", "null", '{"a": ', None]
    rows = spark.createDataFrame([(i, "root", "X", None, t) for i, t in enumerate(texts)], "machine_id long, namespace string, class_name string, collected_at timestamp, properties string")
    good, bad = split_snapshots(rows)
    assert {r.machine_id for r in good.collect()} == {0, 1, 2}
    assert {r.machine_id for r in bad.collect()} == set(range(3, len(texts)))


def test_several_trace_records_on_a_line(spark):
    from fleetscope.sources.trace_log import parse_trace_lines

    # Log lines made up for the test.
    end = ']LOG]!><time="01:02:03.004+60" date="05-06-2026" component="c" context="" type="1" thread="7" file="f.cpp:1">'
    lines = [
        "lost",
        f"<![LOG[one{end}<![LOG[two{end}",
        '<![LOG[has file="x"> inside',
        f"and goes on{end}<![LOG[next",
        f"ends{end}",
        "lost too<![LOG[never closed",
    ]
    rows = spark.createDataFrame([("clientlogs/H1/a.log", i, line) for i, line in enumerate(lines, 1)], "file_path string, line_no long, line string")
    records, quarantine = parse_trace_lines(rows)
    assert sorted((r.line_no, r.message) for r in records.collect()) == [(2, "one"), (2, "two"), (3, 'has file="x"> inside\nand goes on'), (4, "next\nends")]
    assert sorted((r.line_no, r.line) for r in quarantine.collect()) == [(1, "lost"), (6, "<![LOG[never closed"), (6, "lost too")]


def test_large_files_are_read_in_stretches(spark, tmp_path):
    """Line numbers count on over the stretches of a file, whatever their borders cut."""
    texts = {
        "iis/big.log": "".join(f"line {i} {'x' * (i % 97)}\r\n" for i in range(20_000)),
        "iis/open end.log": "one\n\ntwo\rstill two\n\nlast",
        "small.log": "only\n",
        "empty.log": "",
    }
    for name, text in texts.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = files.read_landed_lines(spark, str(tmp_path / "logs"))
        assert lines.select("line").rdd.getNumPartitions() > 1
        rows = sorted((r.file_path, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(name, i + 1, line.removesuffix("\r")) for name, text in texts.items() if text for i, line in enumerate(text.removesuffix("\n").split("\n"))]
    assert rows == sorted(want)
