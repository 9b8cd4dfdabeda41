"""End-to-end jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir, ...)`` and returns a DataFrame. Jobs that
have side outputs write them under a fresh run folder inside ``spark.checkpoint.dir`` (or
an ``output_dir`` the caller gives) and return the rows read back from what they wrote, so
the returned DataFrame never recomputes a stage that already appended to a table.
"""
