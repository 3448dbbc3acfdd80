"""Reusable DataFrame operators: ids, reshaping, metrics, models, top-k, sketches."""
