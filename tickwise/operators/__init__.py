"""DataFrame operators: bar cleaning, indicators, datasets, synthetic bars, forests, metrics."""
