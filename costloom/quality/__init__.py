"""Data quality checks and profiling. Findings are reported as rows and never fail a job."""
