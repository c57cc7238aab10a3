"""End-to-end pipelines that chain operators and write reports, models and submissions."""
