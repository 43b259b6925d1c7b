"""Data sources and sinks: snapshots, tables, the drop folder and scratch storage."""
