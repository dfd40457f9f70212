"""Jobs: each reads the tables under a folder and returns a DataFrame.

Every public job takes ``(spark, tables_dir)``.  Jobs that change a master
write a new version under a run folder inside ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""
