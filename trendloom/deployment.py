"""TOML deployment configuration: sources, output locations and scoring settings."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from trendloom.functions.scores import TrendWeights
from trendloom.models.context_keywords import SentenceModel
from trendloom.operators.keywords import KeywordExtractor, Vocabulary
from trendloom.operators.messages import Field
from trendloom.plans.pipeline import Pipeline, PipelineSettings
from trendloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Topic,
    build_sasl_plain_options,
)
from trendloom.sources.warehouse import Warehouse
from trendloom.streaming.ordered import Lateness

_SECTIONS = {"warehouse", "topic", "vocabulary", "pipeline"}


class DeploymentError(Exception):
    """Raised when the deployment configuration is incomplete or contains an unknown setting."""


@dataclass(frozen=True)
class Deployment:
    """A warehouse, and what the pipeline needs to fill it. `deployment.example.toml` shows every setting."""

    warehouse: Warehouse
    topic: Topic | None
    vocabulary_dir: str | None
    sentence_model: str | bool
    settings: PipelineSettings

    @classmethod
    def load(cls, spark: SparkSession, path: Path) -> "Deployment":
        """Load a deployment from a TOML file."""
        sections = tomllib.loads(path.read_text(encoding="utf-8"))
        if unknown := sorted(set(sections) - _SECTIONS):
            raise DeploymentError(f"{path} has unknown sections: {', '.join(unknown)}.")
        try:
            return cls(
                settings=_parse_pipeline_settings(sections.get("pipeline", {})),
                vocabulary_dir=(
                    sections["vocabulary"]["folder"]
                    if "vocabulary" in sections
                    else None
                ),
                sentence_model=sections.get("vocabulary", {}).get(
                    "sentence_model", False
                ),
                topic=(
                    _build_topic(spark, sections["topic"])
                    if "topic" in sections
                    else None
                ),
                warehouse=Warehouse(spark, **sections["warehouse"]),
            )
        except KeyError as missing_key:
            raise DeploymentError(
                f"{path} needs {missing_key} to be set."
            ) from missing_key
        except TypeError as error:
            raise DeploymentError(f"{path}: {error}") from error

    def pipeline(self) -> Pipeline:
        """Build the pipeline from the source topic to the gold tables."""
        if self.topic is None:
            raise DeploymentError("The pipeline needs a [topic] section.")
        return Pipeline(
            self.topic, self.warehouse, self._keyword_picker(), self.settings
        )

    def _keyword_picker(self) -> KeywordExtractor | None:
        if self.sentence_model:
            model_dir = None if self.sentence_model is True else self.sentence_model
            return SentenceModel.read(
                self.warehouse.spark, self.vocabulary_dir, model_dir
            )
        return (
            Vocabulary.read(self.warehouse.spark, self.vocabulary_dir)
            if self.vocabulary_dir
            else None
        )


def parse_settings(values: Mapping[str, Any]) -> dict[str, Any]:
    """Parse TOML job settings. Naive datetimes default to UTC; `weights`, `lateness` and `fields` use TOML tables."""
    parsers = {
        "weights": lambda table: TrendWeights(**table),
        "lateness": lambda table: Lateness(**table),
        "fields": lambda tables: [Field(**table) for table in tables],
    }
    return {
        name: parsers.get(name, _default_to_utc)(value)
        for name, value in values.items()
    }


def _default_to_utc(value: Any) -> Any:
    if isinstance(value, list):
        return [_default_to_utc(element) for element in value]
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _parse_pipeline_settings(section: Mapping[str, Any]) -> PipelineSettings:
    settings = parse_settings(section)
    for name in ("late_after", "retry_delay"):
        if (minutes := settings.pop(f"{name}_minutes", None)) is not None:
            settings[name] = timedelta(minutes=minutes)
    if not settings.pop("drop_late_uploads", True):
        settings["late_after"] = None
    return PipelineSettings(**settings)


def _build_topic(spark: SparkSession, section: Mapping[str, Any]) -> Topic:
    return (
        FolderTopic.at(spark, section["folder"])
        if "folder" in section
        else _build_kafka_topic(spark, **section)
    )


def _build_kafka_topic(
    spark: SparkSession,
    servers: str,
    name: str,
    username: str = "",
    password_variable: str | None = None,
    options: Mapping[str, str] | None = None,
) -> KafkaTopic:
    auth_options = (
        build_sasl_plain_options(username, os.environ[password_variable])
        if password_variable
        else {}
    )
    return KafkaTopic(spark, servers, name, auth_options | dict(options or {}))
