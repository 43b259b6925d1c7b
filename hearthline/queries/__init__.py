"""Every analysis and job as a function of ``(spark, data_dir)``, where ``data_dir`` is a snapshot directory.

Jobs that write data run on a working copy in scratch space, so a snapshot is never modified. Most
functions have an accompanying ``.sql`` file with the equivalent DuckDB query; see ``cross_check``.
"""
