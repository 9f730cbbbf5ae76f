"""Merchant normalization: find spelling variants of the same merchant and candidate names for shared rules."""
