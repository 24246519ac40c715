"""Structured Streaming jobs that read deliveries from a landing directory.

Each call processes the available data and stops, so it can be scheduled at any interval. There is
no watermark because late rows may belong to periods that are years old. Job state is kept in the
output table, which grows with the data anyway, rather than in executor state stores.
A job's ``location`` holds its checkpoint and tables, which must be kept together.
"""
