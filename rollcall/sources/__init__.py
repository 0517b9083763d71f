"""Readers and writers for input tables, raw files, term-partitioned tables and scratch space."""
