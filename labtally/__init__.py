"""Daily operations marts and business-unit scorecards for a network of dental labs, on Spark."""
