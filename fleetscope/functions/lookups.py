"""Fixed code tables of the managed-fleet data model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SMBIOS system-enclosure chassis type codes and their names.
CHASSIS_NAMES = {
    "1": "Other",
    "2": "Unknown",
    "3": "Desktop",
    "4": "Low Profile Desktop",
    "5": "Pizza Box",
    "6": "Mini Tower",
    "7": "Tower",
    "8": "Portable",
    "9": "Laptop",
    "10": "Notebook",
    "11": "Hand Held",
    "12": "Docking Station",
    "13": "All in One",
    "14": "Sub Notebook",
    "15": "Space-Saving",
    "16": "Lunch Box",
    "17": "Main System Chassis",
    "18": "Expansion Chassis",
    "19": "SubChassis",
    "20": "Bus Expansion Chassis",
    "21": "Peripheral Chassis",
    "22": "RAID Chassis",
    "23": "Rack Mount Chassis",
    "24": "Sealed-case PC",
    "25": "Multi-system chassis",
    "26": "Compact PCI",
    "27": "Advanced TCA",
    "28": "Blade",
    "29": "Blade Enclosure",
    "30": "Tablet",
    "31": "Convertible",
    "32": "Detachable",
    "33": "IoT Gateway",
    "34": "Embedded PC",
    "35": "Mini PC",
    "36": "Stick PC",
}

# Chassis codes counted as notebooks.
NOTEBOOK_CHASSIS = ["8", "9", "10", "11", "12", "14", "18", "21"]

# Application enforcement states of a deployment type on a client.
ENFORCEMENT_STATES = {
    1000: "Success",
    1001: "Already Compliant",
    1002: "Simulate Success",
    2000: "In Progress",
    2001: "Waiting for Content",
    2002: "Installing",
    2003: "Restart to Continue",
    2004: "Waiting for maintenance window",
    2005: "Waiting for schedule",
    2006: "Downloading dependent content",
    2007: "Installing dependent content",
    2008: "Restart to complete",
    2009: "Content downloaded",
    2010: "Waiting for update",
    2011: "Waiting for user session reconnect",
    2012: "Waiting for user logoff",
    2013: "Waiting for user logon",
    2014: "Waiting to install",
    2015: "Waiting retry",
    2016: "Waiting for presentation mode",
    2017: "Waiting for Orchestration",
    2018: "Waiting for network",
    2019: "Pending App-V Virtual Environment",
    2020: "Updating App-V Virtual Environment",
    3000: "Requirements not met",
    3001: "Host platform not applicable",
    4000: "Unknown",
    5000: "Deployment failed",
    5001: "Evaluation failed",
    5002: "Deployment failed",
    5003: "Failed to locate content",
    5004: "Dependency installation failed",
    5005: "Failed to download dependent content",
    5006: "Conflicts with another application deployment",
    5007: "Waiting retry",
    5008: "Failed to uninstall superseded deployment type",
    5009: "Failed to download superseded deployment type",
    5010: "Failed to updating App-V Virtual Environment",
}

# Working-day bits of client business hours, Sunday first.
WEEKDAY_BITS = [
    (1, "Sunday"),
    (2, "Monday"),
    (4, "Tuesday"),
    (8, "Wednesday"),
    (16, "Thursday"),
    (32, "Friday"),
    (64, "Saturday"),
]

# Cipher suites a client needs for TLS 1.2 with the management servers, in report order.
TLS12_CIPHER_SUITES = [
    "TLS_ECDHE_RSA_WITH_AES_256_GCM_SHA384",
    "TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256",
    "TLS_DHE_RSA_WITH_AES_256_GCM_SHA384",
    "TLS_DHE_RSA_WITH_AES_128_GCM_SHA256",
]

# Hotfix that adds TLS 1.2 to the update agent on operating systems older than 6.3.
TLS12_LEGACY_HOTFIX = "KB3140245"

# Update-agent error codes that mean the scan ran out of resources or the store is corrupt.
SCAN_ERROR_CODES = ["0x80070008", "0x80070583"]

# Maintenance-window types.
SERVICE_WINDOW_TYPES = {
    1: "All Deployments",
    2: "Programs",
    3: "Reboot Required",
    4: "Software Updates",
    5: "Task Sequences",
    6: "Business Hours",
}


def map_lookup(mapping: dict, key: Column) -> Column:
    """``mapping[key]`` as a JVM-side map literal; NULL for an unlisted key."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)
