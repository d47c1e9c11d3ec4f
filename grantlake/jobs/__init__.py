"""Batch jobs that read and write the tables of a :class:`grantlake.storage.lake.Lake`."""
