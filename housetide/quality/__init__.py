"""Data quality checks for snapshots, the lake and models. Failures are reported, never raised."""
