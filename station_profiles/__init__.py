"""Climate profiles and clustering of weather stations on Spark.

Raw readings (station, time, temperature, humidity) become monthly or yearly
statistics, then one profile per station, then clusters of stations with a
similar climate.  Every step is a DataFrame transformation, so the same code
runs on a laptop and on a large cluster.

Subpackages:

* ``sources``   - reading tables, raw CSV lines and saved text layouts; writers.
* ``functions`` - column expressions shared by operators (number parsing,
  distances, text formatting of doubles, calendar parsing).
* ``operators`` - DataFrame-to-DataFrame building blocks (statistics,
  profiles, k-means, outlier scores, data-quality reports, merges).
* ``plans``     - whole jobs composed from operators, each a function of
  ``(spark, data_dir)`` that reads the named tables below ``data_dir``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
