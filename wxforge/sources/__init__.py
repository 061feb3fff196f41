"""Readers: the reading tables and landed CSV / ZIP files."""
