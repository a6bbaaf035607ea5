"""wardflow: turn hospital warehouse tables into audited, model-ready datasets on Spark.

The package is organised by what a piece of code takes and returns:

* ``wardflow.sources``   - reading the warehouse tables and writing/reading stage files.
* ``wardflow.functions`` - ``Column -> Column`` expressions (text, dates, numbers, codes).
* ``wardflow.operators`` - ``DataFrame -> DataFrame`` building blocks (joins, rollups,
  profiles, checks, encoding, scaling, splitting, bias tables).
* ``wardflow.plans``     - the composed jobs (acquire, clean, features, validate, bias,
  split, pack) and the named queries that run them over a folder of tables.
* ``wardflow.streaming`` - Structured Streaming versions of the cohort, lab and note jobs.
"""

__version__ = "0.1.0"
