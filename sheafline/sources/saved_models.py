"""Save and load fitted models, with their preprocessing, as Parquet tables.

A model is a dataclass whose fields are arrays, plain values, nested dataclasses or tuples of
these. Its table has one row per array or value, keyed by a dotted path such as
``space.scaler.centre``. Values are stored as JSON and arrays in the ``.npy`` format. Nothing is
pickled, so loading a model cannot execute arbitrary code. A field that scales with the data is a
DataFrame with ``part`` and ``packed`` (serialized array) columns; it is written and read without
being collected to the driver.
"""

import dataclasses
import io
import json
import typing
from collections.abc import Callable, Iterator
from typing import TypeVar
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheafline.sources.storage import (
    LARGE_ROW_PARQUET_OPTIONS,
    claim_output_path,
    fingerprint_path,
    is_committed,
)

Model = TypeVar("Model")

_SCHEMA = "parameter string, value string, npy binary, part bigint"

# Per-session cache of path -> (file fingerprint, model), as of the last save or load.
_MODEL_CACHE: WeakKeyDictionary[SparkSession, dict[str, tuple[str, object]]] = (
    WeakKeyDictionary()
)


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write the model to ``path``, overwriting any previously saved model."""
    names, values, arrays = zip(*_serialize_parameters(model, "model"))
    table = pa.table(
        {"parameter": names, "value": values, "npy": pa.array(arrays, pa.binary())}
    )
    model_df = spark.createDataFrame(table).coalesce(1)
    for name, value in vars(model).items():
        if isinstance(value, DataFrame):
            value = value.selectExpr(
                f"'model.{name}' AS parameter", "packed AS npy", "part"
            )
            model_df = model_df.unionByName(value, allowMissingColumns=True)
    model_df.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
        claim_output_path(spark, path), mode="overwrite"
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model of the given class from ``path``."""
    model_df = spark.read.schema(_SCHEMA).parquet(path)
    rows = model_df.filter("part IS NULL").toArrow().to_pylist()
    parameters = {
        row["parameter"]: _deserialize_parameter(row["value"], row["npy"])
        for row in rows
    }
    for name in (
        f"model.{f.name}"
        for f in dataclasses.fields(model_class)
        if f.type is DataFrame
    ):
        parameters[name] = model_df.filter(col("parameter") == name).selectExpr(
            "part", "npy packed"
        )
    return _build_from_parameters(model_class, "model", parameters)


def save_and_cache_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model and cache it for later ``load_or_fit`` calls in this session."""
    save_model(spark, model, path)
    _MODEL_CACHE.setdefault(spark, {})[path] = fingerprint_path(spark, path), model


def load_or_fit(
    spark: SparkSession, model_class: type[Model], path: str, fit: Callable[[], Model]
) -> Model:
    """Load the saved model, or fit and save it if it is missing or partially written.

    The model is cached per session and reloaded only if its files change.
    """
    cache = _MODEL_CACHE.setdefault(spark, {})
    if not is_committed(spark, path):
        save_and_cache_model(spark, fit(), path)
    elif cache.get(path, (None,))[0] != (fingerprint := fingerprint_path(spark, path)):
        cache[path] = fingerprint, load_model(spark, model_class, path)
    return cache[path][1]


def _serialize_parameters(
    value: object, name: str
) -> Iterator[tuple[str, str | None, bytes | None]]:
    if dataclasses.is_dataclass(value):
        for field in dataclasses.fields(value):
            yield from _serialize_parameters(
                getattr(value, field.name), f"{name}.{field.name}"
            )
    elif isinstance(value, tuple):
        yield name, json.dumps(len(value)), None
        for i, item in enumerate(value):
            yield from _serialize_parameters(item, f"{name}.{i}")
    elif isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        yield name, None, buffer.getvalue()
    elif not isinstance(value, DataFrame):
        yield name, json.dumps(value), None


def _deserialize_parameter(value: str | None, npy: bytes | None) -> object:
    return (
        json.loads(value)
        if npy is None
        else np.load(io.BytesIO(npy), allow_pickle=False)
    )


def _build_from_parameters(target_type: type, name: str, parameters: dict[str, object]):
    if dataclasses.is_dataclass(target_type):
        fields = dataclasses.fields(target_type)
        return target_type(
            *(
                _build_from_parameters(f.type, f"{name}.{f.name}", parameters)
                for f in fields
            )
        )
    if typing.get_origin(target_type) is tuple:
        item_type = typing.get_args(target_type)[0]
        indices = range(parameters[name])
        return tuple(
            _build_from_parameters(item_type, f"{name}.{i}", parameters)
            for i in indices
        )
    return parameters[name]
