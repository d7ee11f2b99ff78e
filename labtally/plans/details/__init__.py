"""Drill-down reports for scorecard metrics: individual cases, products and distributions."""
