"""Daily marts: additive measures per day and business unit that roll up to any date range."""
