"""Data quality checks that fail a load, and reports that diagnose data issues."""
