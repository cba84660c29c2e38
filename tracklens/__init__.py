"""tracklens: catalog analytics on Spark.

Cleans a raw music-track catalog, publishes summary tables, answers the
analytic questions behind a dashboard, evaluates and trains hit classifiers,
and keeps the published tables current from a stream of arriving rows.

Every operator is a function from DataFrames (or a SparkSession plus paths)
to a lazy DataFrame, so Catalyst plans the whole chain and nothing runs on
the Spark driver except small, bounded results.
"""

__version__ = "0.1.0"
