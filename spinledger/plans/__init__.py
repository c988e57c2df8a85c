"""Batch jobs: each reads its inputs, applies operators and updates a `Warehouse`."""
