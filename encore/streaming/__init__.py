"""Structured Streaming jobs over the invoice feed.

Each job reads invoice rows as a stream (from any source whose rows carry the
invoice columns), keeps its progress in a checkpoint folder so that a stopped
job resumes where it left off, and writes to a sink folder.  Results are read
back as ordinary DataFrames with the ``*_result`` functions.
"""
