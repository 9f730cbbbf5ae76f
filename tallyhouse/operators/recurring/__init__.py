"""Detect recurring charges, estimate their cadence and rank savings opportunities.

``selection`` filters the expenses, ``series`` computes metrics for each merchant's payments, ``scoring`` classifies
and ranks them, and ``views`` builds the report tables. ``analysis`` orchestrates these steps.
"""
