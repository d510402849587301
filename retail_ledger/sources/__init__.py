"""Readers of the input tables and decoders of the ERP replies stored as tables."""
