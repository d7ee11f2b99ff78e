"""Data quality audits of the source tables: keys, loads and stored metrics."""
