"""Structured Streaming jobs that read from a landing folder or a table.

Each ``start_`` function returns the running query. By default it processes the available data and stops; with
a trigger ``interval`` such as ``"1 minute"`` it keeps running. Checkpoints are stored in the lake, so a restarted
job resumes where it stopped, and replaying a batch is idempotent.
"""
