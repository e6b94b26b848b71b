"""End-to-end jobs and the named queries built from the operators.

Every query function takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the
staged input tables (see ``homestat.sources.tables``) and returns a lazy DataFrame.
The ``run_*`` jobs additionally write their datasets and reports to a folder.
"""
