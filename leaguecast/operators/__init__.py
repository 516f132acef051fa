"""Reusable distributed building blocks: strict as-of attach, exact quantiles,
ordered running totals, pairwise co-moments and two-sample KS."""
