"""The incident history: ingest, features and targets over incident_log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplan.config import DEFAULT, PlanConfig
from roadplan.operators.features import feature_frame
from roadplan.operators.ingest import IngestResult, ingest_events
from roadplan.operators.split import split_cut_us, with_split
from roadplan.operators.targets import with_synthetic_target, with_target
from roadplan.session import materialise
from roadplan.sources.tables import read_table


def ingest_incidents(spark: SparkSession, data_dir: str) -> IngestResult:
    return ingest_events(read_table(spark, data_dir, "incident_log"))


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean incident table, materialised once in the checkpoint folder so
    that every later stage (quantiles, range joins, analog levels) reads it
    instead of re-running the ingest."""
    return materialise(ingest_incidents(spark, data_dir).clean)


def modelling_frame(clean: DataFrame, cfg: PlanConfig = DEFAULT, target: str = "synthetic",
                    split: bool = True) -> DataFrame:
    """Clean rows with features, exposure, signal, the chosen target (y,
    observed) and, optionally, the chronological split."""
    df = with_synthetic_target(materialise(feature_frame(clean, cfg=cfg)), cfg)
    if target != "synthetic":
        df = with_target(df, target, cfg)
    if split:
        df = with_split(df, split_cut_us(clean, cfg))
    return df.withColumns({"slice": F.to_date("start_dt"), "target": F.lit(target)})
