"""DataFrame operators: split, sample, quantiles, features, model, metrics, extract hygiene."""
