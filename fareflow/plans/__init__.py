"""The jobs users run: one function per job, taking a SparkSession and the tables folder."""
