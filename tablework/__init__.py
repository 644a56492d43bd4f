"""tablework: DataFrame operators and jobs for everyday tabular analytics on Spark.

The package is organised by what a module offers:

* ``sources``   - reading tables with declared schemas, CSV import/export, model persistence
* ``functions`` - column-level helpers (date parsing, number extraction, seeded hashes, bins)
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks (cleaning, profiling,
  distributions, relational helpers, time series, features, models, segmentation)
* ``plans``     - ready-made jobs over the standard tables, one function per report
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
