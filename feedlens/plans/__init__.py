"""Whole jobs over a landing folder: each takes (spark, root) and returns its result DataFrame.

``root`` holds the landed tables (``<root>/<table>.parquet``). Jobs that publish records or
keep history write them under a fresh folder inside ``spark.checkpoint.dir``.
"""
