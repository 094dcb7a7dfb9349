"""tillstar: a retail sales warehouse built from Spark DataFrame jobs.

The library stages raw register sales, builds a star schema with dense,
repeatable surrogate keys, checks its integrity, profiles every column, lays
tables out for selective reads, flags unusual amounts, and computes reports and
dashboard datasets.  Every operator is a function from DataFrames to
DataFrames, so Catalyst plans the whole job and the work scales with the
cluster.

Subpackages:

* ``sources``    reading raw inputs and writing stored tables
* ``functions``  column expressions shared by the jobs (calendar names,
                 age bands, money arithmetic, text parsing)
* ``operators``  generic relational building blocks (surrogate keys,
                 duplicate and orphan checks, outlier tests, profiling)
* ``plans``      the warehouse's named jobs: star build, checks, reports,
                 dashboard datasets, layouts, feed loading, estimates
* ``streaming``  Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
