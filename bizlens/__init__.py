"""bizlens: business reporting on Spark.

Sales, workforce, support-desk and retail analyses written as lazy
DataFrame-in, DataFrame-out operators. Every report is declared with the
DataFrame API so Catalyst can prune columns, push filters into the Parquet
scan and choose join strategies, and it runs unchanged on a laptop or a
cluster.
"""

__version__ = "0.1.0"
