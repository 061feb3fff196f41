"""Structured Streaming jobs: the daily table, alerts, de-duplication, sessions, arrival
volumes and file ingest, maintained incrementally as data arrives."""
