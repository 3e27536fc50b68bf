"""Jobs: each composes operators over the lake tables of one folder.

Every job takes ``(spark, root)``, where ``root`` is the folder holding
the lake tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that
write layers write them under the session's shared checkpoint folder and
return what they wrote, read back.
"""
