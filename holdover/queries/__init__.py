"""Entry points for running every job and report on a folder that contains the standard tables.

Each function takes ``(spark, folder)`` and returns a DataFrame. Jobs write to a scratch folder and
return their output. Streaming jobs run to the end of their input, so the order and batching of
the stored rows do not matter.

Each module has a ``<module>_sql.py`` with equivalent DuckDB SQL, used to cross-check the results.
"""
