"""tillroll: retail sales analytics on Spark.

Every analysis is a function from DataFrames to DataFrames over one table of
invoice lines (see :mod:`tillroll.schema`). Functions stay lazy wherever the
result can be declared; the few that need a scalar first (an exact median,
quintile edges, a fitted model) compute it with a bounded action and return a
DataFrame built from it.

Subpackages:

* :mod:`tillroll.functions` - column expressions shared by every analysis.
* :mod:`tillroll.sources` - readers for the line table, the database and the
  text export feed.
* :mod:`tillroll.operators` - the analyses themselves.
* :mod:`tillroll.plans` - jobs that chain analyses and write result tables.
* :mod:`tillroll.streaming` - continuous ingestion of the export feed.
"""

__version__ = "0.1.0"
