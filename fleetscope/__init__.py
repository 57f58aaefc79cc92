"""fleetscope: Spark DataFrame jobs for managed Windows fleets.

Inventory, deployment and collection reports, update-catalogue clean-up,
site health, log parsing and per-host compliance checks, written as plain
DataFrame transformations so they scale with the fleet.
"""

__version__ = "0.1.0"
