"""Readers and writers: input tables, snapshots, list files, the JSON feed and JDBC."""
