"""I/O for source tables, CSV exports, the mart store and shared scratch space."""
