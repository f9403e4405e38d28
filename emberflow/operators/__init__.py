"""DataFrame operators: running scans, windows, lateness, routing, upserts."""
