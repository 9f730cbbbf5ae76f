"""Readers and writers for input tables, landed pages, uploaded files, CSV and stored tables."""
