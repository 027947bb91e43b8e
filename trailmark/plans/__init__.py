"""Jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir, **parameters)``.  Jobs that change
tables write their output under a fresh run folder (see ``workspace``) and
return what they read back.
"""
