"""Structured Streaming jobs that keep tables, features and scores up to date."""
