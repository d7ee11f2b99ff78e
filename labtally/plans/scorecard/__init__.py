"""The scorecard and its views by tab, period, unit, account and segment."""
