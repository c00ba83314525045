"""Readers and writers: typed table scans, snapshots, the request log, exports and JDBC."""
