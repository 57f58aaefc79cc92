import pytest
from fleetscope.plans import readiness as rd
from tests.conftest import data_dir


def test_readiness_verdicts_are_written_as_json_lines(spark):
    import json

    written = rd.hardware_readiness_verdicts(spark, data_dir("sf0.001"))
    verdicts, lines = written.collect(), []
    for path in written.inputFiles():
        with open(path.removeprefix("file://")) as fh:
            lines += [json.loads(line) for line in fh if line.strip()]
    assert len(lines) == len(verdicts) > 0
    assert all(set(obj) == {"machine_id", "returnCode", "returnResult", "returnReason", "logging"} for obj in lines)
    assert {(o["machine_id"], o["returnCode"]) for o in lines} == {(v.machine_id, v.returnCode) for v in verdicts}


def test_absent_lists_are_no_reason_for_a_reboot(spark):
    import json

    from fleetscope.operators.compliance import pending_reboot

    probes = [{"Build": 19045, "ServicingKeys": [], "FileRenames": None}, {"Build": 19045, "ServicingKeys": [], "FileRenames": ["a"]}]
    rows = [(i, "root", "RebootSignals", "2026-08-01 00:00:00", json.dumps(p)) for i, p in enumerate(probes)]
    snapshots = spark.createDataFrame(rows, "machine_id long, namespace string, class_name string, collected_at string, properties string")
    report, _ = pending_reboot(snapshots, spark.createDataFrame([(0, "A"), (1, "B")], "machine_id long, name string"))
    found = [tuple(r) for r in report.orderBy("machine_id").collect()]
    assert found == [(0, "A", False, False, None, False, False, False), (1, "B", False, False, None, False, True, True)]


def test_missing_processor_data_fails(spark):
    import json

    from fleetscope.plans.readiness import hardware_readiness

    probe = {"SystemDriveBytes": 2**38, "TpmPresent": True, "TpmSpecVersion": "2.0, 0", "SecureBoot": "on", "ProbeErrors": {}}
    snapshots = spark.createDataFrame(
        [(1, "root", "SystemProbe", "2026-08-01 00:00:00", json.dumps(probe))], "machine_id long, namespace string, class_name string, collected_at string, properties string"
    )
    devices = spark.createDataFrame([(1, 1, "M")], "machine_id long, client int, model string")
    memory = spark.createDataFrame([(1, 8192)], "machine_id long, capacity_mb long")
    cpus = rd.Fleet(spark, data_dir("sf0.001")).cpus.limit(0)
    row = hardware_readiness(snapshots, memory, cpus, devices).first()
    assert (row["returnCode"], row["returnReason"]) == (1, "Processor, ")
