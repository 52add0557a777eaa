"""Table pipelines (bronze, silver, gold), checks and reports."""
