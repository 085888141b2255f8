"""roomair: indoor air-quality analytics on Apache Spark.

Sensor messages from school rooms are decoded, aligned and aggregated into
features; rule sets and MLlib models turn the features into advice on when to
open the windows and for how long; outcome jobs measure what following the
advice changed.  Every job is a DataFrame plan keyed by room, so it runs the
same on a laptop and on a cluster.

Sub-packages:

* ``sources``   declared schemas, table readers and sinks
* ``functions`` column expressions (time zones, rounding, rule sets)
* ``operators`` DataFrame -> DataFrame building blocks (fills, as-of joins,
  tick windows, outcomes, models)
* ``plans``     the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
