"""Labour market reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a warehouse or a folder of Parquet tables. Reports that accept a ``selection`` read
only the matching postings. Unless a report states otherwise, a null or unknown code forms its own
group, with null labels. The files in ``sql/`` are independent reference implementations in DuckDB
SQL.
"""
