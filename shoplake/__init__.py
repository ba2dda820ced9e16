"""shoplake: a shop's landing, validation and reporting jobs on Spark.

Users, transactions and click events land as raw files or stream records. The
jobs split each dataset into valid rows and rejects, write date-partitioned
Parquet behind catalog tables, load serving databases over JDBC and answer
the shop's reports, all as DataFrame plans that Catalyst optimises.

Subpackages:

* ``functions``  column expressions: time parsing, money, text normalisation
* ``sources``    readers for CSV, indexed TSV, JSON Lines, landing days, Parquet days, JDBC
* ``sinks``      partitioned Parquet, reject and summary CSV, JDBC, catalog tables
* ``operators``  DataFrame -> DataFrame transforms: quality, stamps, reports, sessions, sketches
* ``plans``      whole jobs composed from the above (raw to processed, serving, curated)
* ``streaming``  Structured Streaming versions of landing, validation and reports
"""

__all__ = ["datasets", "session"]
