"""tripflow: Spark-native analytics for city taxi trips.

The library cleans raw trip records, attaches the weather of each pickup hour,
labels pickups and drop-offs with location zones, counts flows between zones,
profiles trip duration over the calendar and over distance, and fits and
evaluates models that predict trip duration.

Layout:

* ``sources``   -- reading the trip, weather and raw CSV-line tables with
  explicit schemas, and writing tables and text reports.
* ``functions`` -- column expressions (calendar buckets, great-circle distance,
  nearest-centre labels, strict text-to-number parsing).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- the named jobs; each takes ``(spark, tables_dir)`` and
  returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
