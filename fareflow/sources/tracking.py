"""Tracked training runs: experiments, runs, metrics and stored models.

Three small append-only tables under one folder record what each training
run produced, so runs can be compared later with plain Spark queries:

* ``experiments``  experiment_id, name, created_at
* ``runs``         run_id, experiment_id, started_at, model_path
* ``metrics``      run_id, key, value
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

EXPERIMENTS_SCHEMA = "experiment_id string, name string, created_at timestamp"
RUNS_SCHEMA = "run_id string, experiment_id string, started_at timestamp, model_path string"
METRICS_SCHEMA = "run_id string, key string, value double"


@dataclass
class RunTracker:
    spark: SparkSession
    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _append(self, name: str, rows: list, schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self._path(name))

    def experiment_id(self, name: str) -> str:
        """Id of the named experiment, creating it when missing."""
        hit = self._read("experiments", EXPERIMENTS_SCHEMA).where(F.col("name") == name).first()
        if hit:
            return hit["experiment_id"]
        eid = uuid.uuid4().hex
        self._append("experiments", [(eid, name, datetime.now(timezone.utc))], EXPERIMENTS_SCHEMA)
        return eid

    def log_run(self, experiment: str, metrics: dict[str, float], model_path: str | None = None) -> str:
        """Record one run of ``experiment`` with its metrics; returns the run id."""
        eid = self.experiment_id(experiment)
        rid = uuid.uuid4().hex
        self._append("runs", [(rid, eid, datetime.now(timezone.utc), model_path)], RUNS_SCHEMA)
        self._append("metrics", [(rid, k, float(v)) for k, v in metrics.items()], METRICS_SCHEMA)
        return rid

    def runs(self) -> DataFrame:
        """Every run with its experiment name and metrics as columns."""
        exp = self._read("experiments", EXPERIMENTS_SCHEMA)
        runs = self._read("runs", RUNS_SCHEMA)
        met = (self._read("metrics", METRICS_SCHEMA).groupBy("run_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics")))
        return (runs.join(exp.select("experiment_id", F.col("name").alias("experiment")), "experiment_id")
                .join(met, "run_id", "left"))
