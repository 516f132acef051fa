"""Column expressions shared by the jobs: guarded division, outcomes, rounding."""
