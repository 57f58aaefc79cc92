import pytest

from fleetscope.jobs import collections as cj
from fleetscope.jobs import deployments as dj
from fleetscope.jobs import imports as ij
from fleetscope.operators import deployments
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (dj.app_deployment_status, dj.APP_DEPLOYMENT_STATUS_SQL),
    (dj.deployment_state_pivot, dj.DEPLOYMENT_STATE_PIVOT_SQL),
    (dj.deployment_success_by_site, dj.DEPLOYMENT_SUCCESS_BY_SITE_SQL),
    (dj.approx_devices_per_assignment, dj.APPROX_DEVICES_PER_ASSIGNMENT_SQL),
    (dj.metered_usage, dj.METERED_USAGE_SQL),
    (dj.deployment_state_matrix, dj.DEPLOYMENT_STATE_MATRIX_SQL),
    (cj.collections_by_name, cj.COLLECTIONS_BY_NAME_SQL),
    (cj.collection_dependencies, cj.COLLECTION_DEPENDENCIES_SQL),
    (cj.collection_dependency_closure, cj.COLLECTION_DEPENDENCY_CLOSURE_SQL),
    (cj.collections_in_folder, cj.COLLECTIONS_IN_FOLDER_SQL),
    (cj.site_collection_export, cj.SITE_COLLECTION_EXPORT_SQL),
    (cj.add_direct_memberships, cj.ADD_DIRECT_MEMBERSHIPS_SQL),
    (cj.remove_direct_memberships, cj.REMOVE_DIRECT_MEMBERSHIPS_SQL),
    (ij.import_file_read, ij.IMPORT_FILE_READ_SQL),
    (ij.validate_import_requests, ij.VALIDATE_IMPORT_REQUESTS_SQL),
    (ij.directory_prefix_check, ij.DIRECTORY_PREFIX_CHECK_SQL),
    (ij.plan_imports, ij.PLAN_IMPORTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same(job(spark, root), root, sql)


def test_rows_are_dealt_out_before_they_are_made_distinct(spark):
    columns = "machine_id long, application_name string, collection_name string, descript string, enforcement_state int, last_compliance_time timestamp"
    row = (1, "app", "all", None, 1000, None)
    results = spark.createDataFrame([row, row, (1, "app", "all", None, 9999, None), (2, *row[1:]), (1, "app", "all", None, None, None)], columns)
    report = deployments.app_deployment_status(results, spark.createDataFrame([(1, "pc")], "machine_id long, name string"))
    found = {(r["machine_name"], r["enforcement_state"], r["state_label"]) for r in report.collect()}
    assert report.count() == 2 and found == {("pc", 1000, "Success"), ("pc", 9999, None)}
    steps = report._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_COL" in steps.split("Join")[0]
