"""Rating analytics and recommendation on Spark DataFrames.

The package reads raw rating tables (book ratings, a review log, a wide joke
matrix), cleans and reshapes them, gives string keys stable dense integer ids,
trains and tunes factor models and a neighbourhood recommender, measures
their error and produces top-k recommendations joined to catalogue data.

Layout:

* ``sources``   -- declared-schema readers for Parquet tables and delimited dumps, sinks
* ``functions`` -- column expressions shared by many jobs (validity rules, parsing)
* ``operators`` -- reusable DataFrame operators (ids, reshaping, metrics, models, top-k)
* ``plans``     -- the named jobs and reports, each a function of ``(spark, folder)``
* ``streaming`` -- Structured Streaming jobs over the review log
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
