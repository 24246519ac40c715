"""Housetide: ingest, model and analyse weekly housing-market statistics with Apache Spark."""

__version__ = "0.1.0"
