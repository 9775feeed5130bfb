"""vatio: energy readings and container resource metrics on PySpark.

The package is a set of plain ``DataFrame -> DataFrame`` operators
(``vatio.operators``), scalar column expressions (``vatio.functions``),
readers and writers for the text, archive, catalog and JDBC layouts the
jobs exchange (``vatio.sources``), Structured Streaming jobs
(``vatio.streaming``) and table-level jobs that wire them together
(``vatio.plans``).  Every job stays lazy and distributed: nothing but
small metadata (file listings, one-row bounds) reaches the Spark driver.
"""

__version__ = "0.1.0"
