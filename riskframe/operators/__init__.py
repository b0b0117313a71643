"""DataFrame -> DataFrame operators: preparation, ranking, splits, percentiles, reports, metrics,
fairness, scoring and model fitting."""
