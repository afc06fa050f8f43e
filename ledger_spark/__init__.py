"""Discover, ingest, consolidate and analyse the quarterly statements of health-plan operators."""

__version__ = "0.2.0"
