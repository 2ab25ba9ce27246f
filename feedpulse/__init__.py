"""feedpulse: product analytics for news-feed and messenger event logs on Apache Spark.

The package is organised by role:

* ``sources``   -- declared schemas, readers for the logs and reference tables, table sinks
* ``functions`` -- reusable column expressions (action flags, safe ratios, distribution tails,
                   stable hashing and seeded draws)
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (metrics, retention, experiments,
                   anomaly bands, impact and forecasting fits)
* ``plans``     -- end-to-end jobs that read a data folder, run operators and write results
* ``streaming`` -- Structured Streaming versions of the scheduled jobs
"""

__version__ = "0.1.0"
