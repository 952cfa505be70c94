"""Reports and jobs composed from the operators.

Each module holds DataFrame-level reports (``report(entries, ...)``) and job
functions (``*_job(spark, tables_dir, ...)``) that read the stored export
tables from a folder and return the report as a lazy DataFrame.
"""
