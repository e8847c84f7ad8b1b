"""DataFrame operators for forecasting: samples, features, encoding, folds and metrics."""
