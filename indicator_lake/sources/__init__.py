"""Readers and writers: landed tables, CSV zones, JDBC, the REST fetcher and serving reads."""
