"""tripmart: a bike-share trip warehouse built on Spark DataFrames.

Layers, each a set of DataFrame-to-DataFrame functions:

* ``sources``   - archive listings, landed CSV records, raw ("bronze") tables,
                  stored tables and published views;
* ``functions`` - column expressions: time parsing, lenient casts, month keys,
                  CSV field splitting, header normalisation;
* ``operators`` - relational building blocks: deduplication, filters,
                  grouped counts, merges and data-quality checks;
* ``plans``     - the end-to-end jobs: silver trips, the four marts, the
                  quality report, the daily refresh and trip analyses;
* ``streaming`` - incremental variants built on Structured Streaming.

``tripmart.jobs`` exposes every job as a function of ``(spark, root)`` where
``root`` is a folder holding the input tables as Parquet.
"""

__version__ = "0.1.0"
