"""End-to-end jobs: each reads a data folder (``<dir>/<table>.parquet``), runs operators and
returns the result as a DataFrame; jobs with side outputs also write their tables.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults are the standard
run of the job (report dates, experiment ids, model settings).
"""
