"""Reusable, skew-tolerant distributed operators. None of them shuffles all rows for a key to a single task."""
