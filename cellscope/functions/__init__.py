"""Column builders for per-cell formula features."""
