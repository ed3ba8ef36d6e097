"""Helpers for comparing job results with a reference SQL statement of them."""
