"""Column expressions shared by the jobs: labels, feature checks, text and CSV parsing."""
