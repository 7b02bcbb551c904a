"""Reusable DataFrame operators: latest row per key, top-k per group, histograms, profiles."""
