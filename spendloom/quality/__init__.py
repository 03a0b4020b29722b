"""Data quality checks that must pass before publishing, and audits for diagnosing failures."""
