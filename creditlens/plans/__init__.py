"""End-to-end jobs.  Each job is ``job(spark, data_dir, ...) -> DataFrame``.

``data_dir`` holds the input tables as ``<table>.parquet``.  Jobs that write
tables or reports take an optional ``out_dir``; without one they write to a
fresh run folder under the session's shared output location.
"""
