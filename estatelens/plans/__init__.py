"""Whole reports, one job per query, and reference SQL for the exact ones."""
