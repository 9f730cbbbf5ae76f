"""End-to-end jobs. Each takes a :class:`~tallyhouse.sources.books.Books` instance and job-specific options, validates
its inputs, writes its outputs to the home directory, and returns a :class:`~tallyhouse.jobs.outputs.JobResult`.
"""
