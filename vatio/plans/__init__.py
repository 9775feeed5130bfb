"""Jobs over a folder of stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Parameters default to the settings the reports run with; pass others as
keyword arguments.
"""
