"""Readers and writers: input tables, CSV files of differing layouts, JDBC, and table sinks."""
