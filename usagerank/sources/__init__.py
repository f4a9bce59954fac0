"""Readers and writers for input tables, text deliveries, CSV outputs and stored tables."""
