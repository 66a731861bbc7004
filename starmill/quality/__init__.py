"""Data quality checks, post-load validation suites and detailed audits."""
