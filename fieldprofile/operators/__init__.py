"""Operators: frequency tables, per-column metrics, ranked lists, ranks, checks."""
