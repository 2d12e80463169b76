"""fraudlane: card-payment fraud scoring, reviewer feedback and alerting on Spark.

The package is a set of DataFrame -> DataFrame functions grouped by concern:

* ``sources``   -- reading tables and landed topics, writing topics and tables
* ``functions`` -- column expressions shared by several operators
* ``operators`` -- the batch building blocks (decode, validate, enrich, score, ...)
* ``plans``     -- whole jobs over a folder of tables, one function per job
* ``streaming`` -- Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
