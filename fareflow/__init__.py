"""fareflow: fare-price analytics on Apache Spark.

The library takes airline ticket records from raw exports, landing batches
and message feeds to evaluated price predictions:

* ``sources``   readers and writers: CSV exports, layered tables, file-backed
                topics, benchmark log lines, tracked runs.
* ``functions`` column expressions: strict numeric text casts, split hashes,
                JSON message encoding and decoding, log field extraction.
* ``operators`` DataFrame-to-DataFrame building blocks: category encoders,
                scaler, least squares, expanding (per-row refit) regression,
                blocked prefix scans, sampling, profiling, monitoring summaries.
* ``plans``     the jobs users run, one function per job, each taking a
                ``SparkSession`` and the folder holding the tables.
* ``streaming`` Structured Streaming jobs that decode, encode, score and
                publish messages as they arrive, with durable state.
"""

__version__ = "0.1.0"
