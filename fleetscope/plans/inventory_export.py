"""Flagship inventory export: one 32-column row per active workstation as a dated CSV report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.jobs.settings import AS_OF_DATE, DEFAULT_DOMAIN, SITE_RULES
from fleetscope.operators.inventory import device_inventory
from fleetscope.session import output_dir, reports_dir
from fleetscope.sources.sinks import write_csv_report, write_table
from fleetscope.sources.tables import Fleet


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return device_inventory(
        f.devices, f.bios_records, f.cpus, f.memory_modules, f.logical_disks, SITE_RULES, DEFAULT_DOMAIN
    )


def device_inventory_export(spark: SparkSession, root: str) -> DataFrame:
    """Build the inventory once into a Parquet table, write ``inventory_M-d-yyyy`` from it, return it.

    The joins run once; the CSV report and the returned frame both read the table.
    """
    table = write_table(inventory_report(spark, root), output_dir(spark, "inventory"))
    write_csv_report(table.orderBy("MachineID"), reports_dir(spark), "inventory", AS_OF_DATE)
    return table
