"""Data quality: declared checks, acceptance suites, and diagnostics that explain failures."""
