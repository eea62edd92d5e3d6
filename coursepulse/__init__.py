"""coursepulse: learner analytics for online-course data on Apache Spark.

The package loads the raw export of a virtual learning environment (course
runs, assessments, learner records, submissions and the daily click log)
into typed, checked tables and answers engagement, funnel, retention and
risk questions with Spark DataFrame plans that scale with the click log.

Layout:

* ``sources``   - reading the raw extract, typed staging, the table store
* ``functions`` - exact rounding and shared column expressions
* ``operators`` - reusable relational building blocks and data checks
* ``plans``     - the analyses, one module per topic
* ``streaming`` - Structured Streaming versions of the click-log jobs
* ``jobs``      - one callable per job, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
