"""Storage layer for the tables, logs and snapshots that jobs write."""
