"""Reusable DataFrame operators: version selection, ranking, checks, upserts, history, sampling, graphs."""
