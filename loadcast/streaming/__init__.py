"""Structured Streaming jobs.

Each job processes all available input and returns its current output. Calling it again with the
same ``lake_root`` resumes from its checkpoint, so no rows are lost or duplicated.
"""
