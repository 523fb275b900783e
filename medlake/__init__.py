"""medlake: a healthcare cost warehouse on Apache Spark.

The package loads patient, medical-cost, insurance and treatment feeds, keeps
warehouse tables current (full loads, incremental loads, upserts and row
changes), streams payment messages, and answers cost, loyalty, staff-ranking,
station and text questions.  Every job is a DataFrame / Spark SQL /
Structured Streaming plan; Python runs on executors only where Spark has no
built-in operator (workbook decoding).

Layout:

* ``functions``  -- column expressions (dates, bands, rounding, CSV cells, text).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``sources``    -- readers: feed tables, CSV, landed files, JDBC, workbooks.
* ``plans``      -- runnable jobs taking ``(spark, data_dir)``.
* ``streaming``  -- payment-message stream jobs.
"""

__version__ = "0.1.0"
