"""Readers and writers: tables, CSV exports, layers, topics, logs and runs."""
