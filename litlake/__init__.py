"""litlake: literacy-indicator lake jobs on Apache Spark.

Student assessment records are turned into municipal, state and national
literacy indicators through Bronze, Silver and Gold Parquet layers.  Every
operator is a plain function over Spark DataFrames; the jobs in
``litlake.plans`` and ``litlake.streaming`` compose them end to end.
"""

__version__ = "0.1.0"
