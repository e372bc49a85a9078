"""Predefined jobs over a directory of the standard tables; each takes ``(spark, sf_dir)``.

The input directory is never modified. Jobs that write output create a new directory under
``spark.checkpoint.dir`` and log its path.
"""
