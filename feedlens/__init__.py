"""feedlens: distributed ingest, enrichment, window metrics and reporting for short-text feeds.

Every public function is a DataFrame transform or a Spark job. Importing the package starts
nothing; jobs take a SparkSession and paths as arguments.
"""

__version__ = "0.1.0"
