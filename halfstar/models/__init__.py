"""Rating prediction models: training, scoring, tuning and diagnostics."""
