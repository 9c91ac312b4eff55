"""kirana: bulk reconciliation and correction of grocery-franchise back-office data on Spark.

Every job is a set-based DataFrame transformation: it reads tables with explicit
schemas, computes the corrected table, the change set and the rejected rows with
Spark's own operators, and writes them as new table versions.
"""

__version__ = "0.1.0"
