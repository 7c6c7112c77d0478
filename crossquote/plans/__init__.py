"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``, or ``store_dir`` if given.
Drills and replays don't accept ``store_dir`` because they require an empty store. Queries expressible in
plain SQL have a reference implementation in ``sql/<query>.sql``. See the README for terminology.
"""
