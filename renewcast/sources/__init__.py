"""I/O for source tables, CSV and database snapshots, exports, stores and archives."""
