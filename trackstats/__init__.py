"""trackstats: batch and streaming analytics over music chart exports, built on Spark.

Raw chart exports land as text lines. The library reads them with a fixed schema,
cleans and keys every record, splits the records into four entity tables (songs,
characteristics, playlists, charts), and computes dashboard reports from those tables.
Every step is a lazy Spark DataFrame plan; nothing is collected to the driver except
bounded summaries (a handful of partition sizes or model coefficients).

Layout:
    functions   column expressions (CSV field parsing, grouped counts, dates, correlation)
    sources     export-line reader and the table store (Parquet folder or JDBC database)
    operators   reusable DataFrame operators (top-k, keys, joins, reshaping, graphs)
    plans       the domain layer: cleaning, entity tables, reports, jobs, models
    streaming   Structured Streaming jobs over landing export lines
"""

__version__ = "0.1.0"
