"""Multi-step jobs: inventory export, catalogue maintenance, device import run, upgrade
readiness and client health."""
