"""Predefined queries over a directory of input tables. Each query is a function taking ``(spark, data_dir)``.

Queries run the library's plans and jobs with default settings. Those that write tables use a new directory
under ``spark.checkpoint.dir`` and return the data read back from it. Call the job directly to set the output path.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
