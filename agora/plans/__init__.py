"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the live
job's defaults, so it can be scheduled as is or called with other horizons.
"""
