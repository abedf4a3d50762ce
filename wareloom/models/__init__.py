"""Models that impute missing catalogue values and flag likely errors. They are fitted using only aggregations."""
