"""lendwise: lending-library circulation analytics on Spark.

Typed loading, bulk constraint checks, batch changes, circulation reports,
late-fine assessment and batch checkout, written as DataFrame jobs that run
unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
