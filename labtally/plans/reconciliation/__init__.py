"""Reconciliation checks that compare two calculations of a metric or validate the marts' assumptions."""
