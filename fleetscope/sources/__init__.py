"""Readers for landed fleet tables, host snapshots, log lines and import lists; report writers."""
