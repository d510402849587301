"""Continuous ingest of arriving POS line files."""

__all__ = []
