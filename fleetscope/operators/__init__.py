"""DataFrame-in, DataFrame-out operators, one module per area.

inventory     device facts rolled up per device, the 32-column inventory
deployments   decoded deployment states, pivots, per-site success, metered usage
collections   collection lookups, dependency graph, exports, direct memberships
imports       import request validation, action planning and application
updates       catalogue counts, superseded declines, guarded iterative purge
health        status-message volumes and top lists, online gauges, inbox backlog
logs          web-log tails and latency, scan results, firewall captures
compliance    per-host checks from landed snapshots
site_services site-server reports whose inputs come from server-side tables
database      index upkeep and database file size reports
graphs        breadth-first reachability by iterated joins
"""
