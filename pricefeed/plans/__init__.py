"""Planned runs: catch-up windows, manifests, table writes, the run ledger and load jobs."""
