"""Business queries: each takes DataFrames and returns the answer as a DataFrame.

Every query module also offers ``*_job(spark, root)`` entry points that read
the raw tables from a folder and run the query over the whole tables.
"""
