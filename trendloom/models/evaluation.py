"""Shared model utilities: time-based train/test split, persistence, and evaluation against a baseline."""

import logging
from datetime import datetime
from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.sources.tables import AppendTable
from trendloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPORT_TABLE = "model_reports"

_REPORT_SCHEMA = "model STRING, metric STRING, test_videos BIGINT, model_value DOUBLE, baseline_value DOUBLE, reported_at TIMESTAMP"

FittedModel = TypeVar("FittedModel", bound=Model)


def split_by_upload(test_start: datetime) -> Column:
    """Label uploads before `test_start` as 'train' and the rest as 'test', so models are evaluated on later data."""
    return F.when(F.col("published_at") < F.lit(test_start), "train").otherwise("test")


def save_and_reload(model: FittedModel, warehouse: Warehouse, name: str) -> FittedModel:
    """Save and reload a model, so that scoring uses the same artifact that downstream jobs will load."""
    path = warehouse.model_path(name)
    model.save(path)
    logger.info("Saved the model %s at %s", name, path)
    return type(model).load(path)


def report_metric(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    metric: str,
    model_col: Column,
    baseline_col: Column,
) -> None:
    """Average a per-row metric over the test set for the model and its baseline; log and store the result."""
    test_df = df.filter(F.col("data_split") == "test")
    num_videos, model_value, baseline_value = test_df.agg(
        F.count("*"), F.avg(model_col), F.avg(baseline_col)
    ).first()
    logger.info(
        "%s on %d test videos: %s %s, baseline %s",
        name,
        num_videos,
        metric,
        model_value,
        baseline_value,
    )
    values = [
        *map(F.lit, (name, metric, num_videos, model_value, baseline_value)),
        F.current_timestamp(),
    ]
    table = AppendTable(warehouse, REPORT_TABLE, _REPORT_SCHEMA)
    schema = table.read().schema
    table.append(
        warehouse.spark.range(0, 1, 1, 1).select(*values).toDF(*schema.names).to(schema)
    )
