"""staycost: short-term rental rates against the monthly cost of owning a home, on Spark.

The library is a set of DataFrame -> DataFrame stages (``operators``), Column -> Column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs that read the
input tables from a folder (``plans``) and incremental file-stream jobs (``streaming``).
"""

__version__ = "0.1.0"
