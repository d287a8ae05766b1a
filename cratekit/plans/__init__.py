"""The report and load jobs.

Each module holds DataFrame-to-DataFrame transformations plus ``*_job``
functions of ``(spark, tables_dir)`` that read the raw tables under
``tables_dir`` and return the job's result as a lazy DataFrame.
"""
