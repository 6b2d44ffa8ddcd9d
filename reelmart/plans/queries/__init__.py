"""Query wrappers for the batch jobs. Each reads a directory of source tables, runs its job and returns the result.

Jobs publish to ``target`` if given, and otherwise to scratch space, which lasts until the application ends.
"""
