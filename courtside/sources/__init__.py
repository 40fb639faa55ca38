"""Readers and writers: stored tables, the raw topic, JDBC and console sinks."""
