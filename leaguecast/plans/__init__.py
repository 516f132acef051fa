"""Query-level jobs, one module per area: results, standings, features,
prepare, forecast, evaluate, validate, drift, checks, explore and models."""
