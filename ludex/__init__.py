"""ludex: catalogue analytics and recommendations for a game store, on Spark.

The package turns the raw store tables (games, users, play, reviews, bundles,
attribute tables, sign-ups and searches) into ranked lists, ratings, models,
audits and conformed tables.  Every job is a DataFrame plan; nothing is
collected to the driver.

Sub-packages:

* ``sources``   - table schemas, readers, conforming loaders and table sinks
* ``functions`` - column expressions shared by the jobs (text, hashing, signals)
* ``operators`` - reusable DataFrame operators (top-k, dense ids, skew-safe pairs)
* ``plans``     - the jobs themselves, one function per result
* ``streaming`` - Structured Streaming versions of the ingest and count jobs
"""

__version__ = "0.1.0"
