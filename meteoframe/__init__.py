"""meteoframe: Spark-native analytics for weather-station time series.

The package is organised by role:

* ``sources``   typed table loaders, raw-line ingestion, text/catalog/archive sinks
* ``functions`` column expressions (calendar keys, great-circle distance, kernel gaps, exact sums)
* ``operators`` reusable DataFrame -> DataFrame building blocks (filters, joins, ranking, runs, as-of)
* ``plans``     the analytical jobs: each exposes a pure DataFrame function and a ``(spark, data_dir)`` job
* ``streaming`` Structured Streaming pipelines over arriving reading files

Every operator is declarative DataFrame code so Catalyst can push filters to the Parquet scan,
prune columns and plan partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
