import pytest

from fleetscope.jobs import inventory as jobs
from fleetscope.plans.inventory_export import device_inventory_export
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (jobs.active_workstations, jobs.ACTIVE_WORKSTATIONS_SQL),
    (jobs.site_classification, jobs.SITE_CLASSIFICATION_SQL),
    (jobs.device_type_classification, jobs.DEVICE_TYPE_CLASSIFICATION_SQL),
    (jobs.manufacturer_normalization, jobs.MANUFACTURER_NORMALIZATION_SQL),
    (jobs.os_normalization, jobs.OS_NORMALIZATION_SQL),
    (jobs.latest_bios, jobs.LATEST_BIOS_SQL),
    (jobs.cpu_rollup, jobs.CPU_ROLLUP_SQL),
    (jobs.memory_rollup, jobs.MEMORY_ROLLUP_SQL),
    (jobs.disk_rollup, jobs.DISK_ROLLUP_SQL),
    (jobs.network_address_lists, jobs.NETWORK_ADDRESS_LISTS_SQL),
    (jobs.domain_and_last_logon, jobs.DOMAIN_AND_LAST_LOGON_SQL),
    (jobs.encryption_status, jobs.ENCRYPTION_STATUS_SQL),
    (jobs.serial_lookup, jobs.SERIAL_LOOKUP_SQL),
    (jobs.resolve_ip_mac, jobs.RESOLVE_IP_MAC_SQL),
    (jobs.device_ou, jobs.DEVICE_OU_SQL),
    (jobs.duplicate_mac_devices, jobs.DUPLICATE_MAC_DEVICES_SQL),
    (jobs.fleet_composition, jobs.FLEET_COMPOSITION_SQL),
    (jobs.low_disk_workstations, jobs.LOW_DISK_WORKSTATIONS_SQL),
    (device_inventory_export, jobs.DEVICE_INVENTORY_EXPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same(job(spark, root), root, sql)
