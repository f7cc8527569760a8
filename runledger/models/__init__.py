"""Models built from the run table: predictions, forecasts, clusters, error templates and anomaly scores."""
