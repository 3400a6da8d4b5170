"""Writing one computation to several outputs.

A job with side outputs (late rows, alerts, quarantined lines) computes its
tagged rows once - checkpointed to the shared folder, which also cuts the
lineage - and writes each output from that copy, so no output recomputes
the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import new_run_dir, shared_dir


def routed_outputs(routes: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each routed DataFrame as Parquet to ``out_dir/<name>``; returns
    the folder of each output."""
    paths = {}
    for name, part in routes.items():
        path = f"{out_dir}/{name}"
        part.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder (reliable, survives
    executor loss) so several outputs can be derived from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)
