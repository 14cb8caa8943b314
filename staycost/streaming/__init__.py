"""Incremental jobs over files as they land.

Each job reads a folder with Spark's file stream source, whose checkpoint records which files
were processed, so a restart resumes with the files that landed since and never reads a file
twice. Results go either to a file sink (exactly once through its commit log) or, through
``foreachBatch``, to a folder that belongs to the batch; tables are derived from all such folders.
"""
