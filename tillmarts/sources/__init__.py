"""I/O for source tables, stored tables and the shared scratch directory."""
