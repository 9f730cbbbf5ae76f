"""Predefined queries: each takes a session and a directory of tables (or books), and returns one DataFrame.

A query that wraps a whole job runs it with its standard options, writes the job's output files to scratch
space, and returns its main table. Each module has a companion ``*_sql`` module with independently written
DuckDB SQL for most of its queries, used as a reference to validate the Spark results.
"""
