"""Shared base classes, lookup tables and persistence for estimators and models."""

import dataclasses
import importlib
import json
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.session import run_concurrently, create_small_dataframe
from gaugecast.sources.storage import (
    is_write_complete,
    publishing,
    materialize_parquet,
    touch,
)


class Lookup:
    """Fitted statistics with one row per value of `keys`, or a single row if there are no keys.

    A keyed lookup grows with the number of stations, so it is materialized as a table, which Spark
    broadcasts only if its files are small. A single-row lookup is inlined as literals.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    @classmethod
    def compute(cls, stats_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize `stats_df` eagerly, so that the lookup no longer depends on the source data."""
        if keys:
            return cls(materialize_parquet(stats_df), keys)
        return cls(
            create_small_dataframe(
                stats_df.sparkSession, [stats_df.first()], stats_df.schema
            ),
            keys,
        )

    @cached_property
    def _literals(self) -> dict[str, Column]:
        row = self.table.first()
        return {
            field.name: F.lit(row[field.name]).cast(field.dataType)
            for field in self.table.schema
        }

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the statistics for each row's key to `df`; unseen keys get nulls."""
        return (
            df.join(self.table, self.keys, "left")
            if self.keys
            else df.withColumns(self._literals)
        )


class DataclassEstimator(Estimator):
    """An estimator whose parameters are the fields of a dataclass."""

    def __post_init__(self):
        Estimator.__init__(self)


class DataclassModel(Model, MLWritable, MLReadable):
    """A model whose state is the fields of a dataclass.

    It saves and loads like any MLlib model, alone or in a `PipelineModel`. A field may hold plain
    values, a DataFrame, a `Lookup`, another model or dataclass, or a dict of these.
    """

    def __post_init__(self):
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: DataclassModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        """Write the model's fields first and the metadata last, so that a directory with metadata is complete."""
        metadata = {
            **self._save(self.model, path),
            "uid": self.model.uid,
            "sparkVersion": self.sparkSession.version,
        }
        create_small_dataframe(
            self.sparkSession, [[json.dumps(metadata)]], "value string"
        ).write.text(f"{path}/metadata")

    def _save(self, value: Any, path: str) -> dict:
        if isinstance(value, dict):
            save_tasks = [
                partial(self._save, part, f"{path}/{name}")
                for name, part in value.items()
            ]
            return {
                "parts": list(
                    zip(value, run_concurrently(self.sparkSession, *save_tasks))
                )
            }
        if isinstance(value, Lookup):
            return self._save(value.table, path) | {"keys": value.keys}
        if isinstance(value, DataFrame):
            value.write.parquet(path)
            return {"schema": value.schema.toDDL()}
        class_metadata = {"class": f"{type(value).__module__}.{type(value).__name__}"}
        if dataclasses.is_dataclass(value):
            state = {
                field.name: getattr(value, field.name)
                for field in dataclasses.fields(value)
            }
            return class_metadata | {"state": self._save(state, path)}
        if isinstance(value, MLWritable):
            value.write().session(self.sparkSession).save(path)
            return class_metadata
        return {"value": value}


class _ModelReader(MLReader):
    def load(self, path: str) -> Model:
        return self._load(
            DefaultParamsReader.loadMetadata(path, self.sparkSession), path
        )

    def _load(self, entry: dict, path: str) -> Any:
        if "parts" in entry:
            parts = dict(entry["parts"])
            load_tasks = [
                partial(self._load, part, f"{path}/{name}")
                for name, part in parts.items()
            ]
            return dict(zip(parts, run_concurrently(self.sparkSession, *load_tasks)))
        if "schema" in entry:
            table = self.sparkSession.read.schema(entry["schema"]).parquet(path)
            return Lookup(table, entry["keys"]) if "keys" in entry else table
        if "class" not in entry:
            return entry["value"]
        module_name, _, class_name = entry["class"].rpartition(".")
        if not module_name.startswith(
            ("gaugecast.models.", "gaugecast.schema", "pyspark.ml.")
        ):
            raise ValueError(
                f"{path} holds a model of the unknown class {entry['class']}."
            )
        model_class = getattr(importlib.import_module(module_name), class_name)
        if "state" in entry:
            return model_class(**self._load(entry["state"], path))
        return model_class.read().session(self.sparkSession).load(path)


def save_model(spark: SparkSession, model: MLWritable, path: str) -> None:
    """Publish `model` to `path` with a `_SUCCESS` marker, replacing any existing model."""
    with publishing(spark, path) as staging_path:
        model.write().session(spark).save(staging_path)
        touch(spark, f"{staging_path}/_SUCCESS")


def load_or_fit(
    spark: SparkSession,
    estimator: Estimator,
    read_training_data: Callable[[], DataFrame],
    path: str,
) -> Model:
    """Load the model at `path`, or fit `estimator` and save the result if no complete model exists there."""
    if is_write_complete(spark, path):
        return _ModelReader().session(spark).load(path)
    model = estimator.fit(read_training_data())
    save_model(spark, model, path)
    return model
