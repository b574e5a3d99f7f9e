"""The analyses: each takes invoice lines (raw, clean or in scope) and returns a DataFrame."""
