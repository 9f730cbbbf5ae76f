"""Totals and pivots by group, category, merchant, account, tag and year."""
