"""Ready-made jobs over the standard tables, one module per subject.

Each job is a function ``(spark, folder, ...) -> DataFrame`` that reads the raw tables it
needs from ``folder`` and returns its result lazily, or after writing it when the job's
purpose is to produce a table.
"""
