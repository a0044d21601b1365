"""Retail warehouse: dimensions, detail facts, summaries and reports."""
