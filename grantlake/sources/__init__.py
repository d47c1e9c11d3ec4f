"""Readers for the lake's input sources: archives, standalone XML files, topic lists and Parquet datasets."""
