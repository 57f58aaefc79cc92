import pytest

from fleetscope.jobs import health as hj
from fleetscope.jobs import logs as lj
from fleetscope.jobs import snapshots as sj
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (hj.status_message_volume, hj.STATUS_MESSAGE_VOLUME_SQL),
    (hj.top_status_messages, hj.TOP_STATUS_MESSAGES_SQL),
    (hj.top_status_errors, hj.TOP_STATUS_ERRORS_SQL),
    (hj.clients_per_management_point, hj.CLIENTS_PER_MANAGEMENT_POINT_SQL),
    (hj.hourly_online_clients, hj.HOURLY_ONLINE_CLIENTS_SQL),
    (hj.inbox_backlog, hj.INBOX_BACKLOG_SQL),
    (lj.trace_log_ingest, lj.TRACE_LOG_INGEST_SQL),
    (lj.web_log_ingest, lj.WEB_LOG_INGEST_SQL),
    (lj.recent_web_requests, lj.RECENT_WEB_REQUESTS_SQL),
    (lj.requests_from_client, lj.REQUESTS_FROM_CLIENT_SQL),
    (lj.web_latency_percentiles, lj.WEB_LATENCY_PERCENTILES_SQL),
    (lj.successful_scans, lj.SUCCESSFUL_SCANS_SQL),
    (lj.errors_after_last_scan, lj.ERRORS_AFTER_LAST_SCAN_SQL),
    (lj.firewall_state, lj.FIREWALL_STATE_SQL),
    (lj.stale_scan_hosts, lj.STALE_SCAN_HOSTS_SQL),
    (lj.web_error_rate, lj.WEB_ERROR_RATE_SQL),
    (sj.host_snapshot_load, sj.HOST_SNAPSHOT_LOAD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same(job(spark, root), root, sql)


def test_trace_parser_blocks_and_quarantine(spark, monkeypatch):
    """Records spanning block edges parse the same; stray, unclosed and junk lines are quarantined."""
    from fleetscope.sources import trace_log

    # Invented log lines for the test.
    rec = '<![LOG[{m}]LOG]!><time="10:00:0{s}.000+060" date="06-01-2026" component="c" context="" type="1" thread="7" file="a.cpp:1">'
    lines = [
        "junk before any record",
        rec.format(m="one", s=1),
        "<![LOG[two starts",
        "continues",
        'and ends]LOG]!><time="10:00:02.000-120" date="06-01-2026" component="c" context="" type="" thread="8" file="b.cpp:2">',
        "stray after a record",
        "<![LOG[never closes",
        "still open",
        rec.format(m="three", s=3),
    ]
    df = spark.createDataFrame(
        [("clientlogs/H1/x.log", i + 1, text) for i, text in enumerate(lines)], "file_path string, line_no long, line string"
    )
    for block in (2, 3, 1 << 16):
        monkeypatch.setattr(trace_log, "BLOCK_LINES", block)
        records, bad = trace_log.parse_trace_lines(df)
        got = sorted((r.line_no, r.message, r.bias, r.severity) for r in records.collect())
        assert got == [(2, "one", 60, 1), (3, "two starts\ncontinues\nand ends", -120, None), (9, "three", 60, 1)]
        assert sorted(r.line_no for r in bad.collect()) == [1, 6, 7, 8]
