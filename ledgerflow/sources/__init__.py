"""Readers and writers: tables, topic messages, landing files, CSV and JSON sinks."""
