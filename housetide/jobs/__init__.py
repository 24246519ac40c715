"""Batch jobs that load the lake and keep the warehouse up to date. All are safe to rerun."""
