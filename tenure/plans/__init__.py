"""Named jobs: each reads the raw tables from a folder and returns a result.

Every job has the signature ``job(spark, data_dir, **params)`` and returns a
DataFrame; jobs that must persist their output write it under the session's
shared checkpoint folder and return the written table read back.
"""
