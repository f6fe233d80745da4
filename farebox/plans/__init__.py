"""Multi-step plans: Silver build, Gold build, zone refresh, landing and run ledger."""
