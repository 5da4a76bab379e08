"""Incremental jobs over inputs that keep arriving."""
