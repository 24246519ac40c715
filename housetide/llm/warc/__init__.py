"""WARC 1.1 web archive support: writing captures, and reading and joining records."""
