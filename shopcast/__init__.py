"""shopcast: retail sales and ad-delivery analytics on Spark DataFrames.

Sub-packages:

* ``sources``   -- readers and writers (parquet tables, delimited text, JSON,
  GeoJSON, partitioned tables, JDBC).
* ``functions`` -- column expressions (periods, IPv4 parsing, age bands,
  density classes).
* ``operators`` -- DataFrame-to-DataFrame building blocks (revenue, stock,
  geolocation, bookings, delivery aggregates).
* ``plans``     -- end-to-end jobs that read a folder of tables and return a
  report DataFrame.
* ``streaming`` -- Structured Streaming jobs over line and impression streams.
"""

__version__ = "0.1.0"
