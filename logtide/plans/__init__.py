"""Jobs: each reads the tables in a folder and composes operators into one report,
view or pipeline run.  Every job takes ``(spark, tables_dir)``; jobs that write
put their output under the session's shared folder (``spark.checkpoint.dir``)."""
