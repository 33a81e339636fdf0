"""Save and load fitted classifiers so that later document batches are scored consistently.

A model is stored as a single NumPy archive with one entry per field. Loading it executes no code.
"""

import json
from dataclasses import fields, is_dataclass
from io import BytesIO
from os import PathLike, fspath
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tillgate.sources import files

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str | PathLike) -> None:
    """Write a quality, toxicity or language model to a new file on any Spark filesystem."""
    if files.exists(spark, fspath(path)):
        raise FileExistsError(path)
    archive = BytesIO()
    np.savez_compressed(archive, **_serialize_fields(model, type(model).__name__))
    files.write_bytes(spark, fspath(path), archive.getvalue())


def load_model(
    spark: SparkSession, model_class: type[Model], path: str | PathLike
) -> Model:
    """Load an instance of ``model_class`` from a file written by ``save_model``."""
    with np.load(BytesIO(files.read_bytes(spark, fspath(path)))) as archive:
        try:
            return _deserialize_fields(model_class, model_class.__name__, archive)
        except KeyError as exc:
            raise ValueError(f"{path} holds no {model_class.__name__}") from exc


def _serialize_fields(value: object, name: str) -> dict[str, np.ndarray]:
    if not is_dataclass(value):
        return {
            name: (
                value if isinstance(value, np.ndarray) else np.array(json.dumps(value))
            )
        }
    entries = {}
    for field in fields(value):
        entries |= _serialize_fields(getattr(value, field.name), f"{name}.{field.name}")
    return entries


def _deserialize_fields(cls: type, name: str, archive: np.lib.npyio.NpzFile):
    if is_dataclass(cls):
        return cls(
            *(
                _deserialize_fields(field.type, f"{name}.{field.name}", archive)
                for field in fields(cls)
            )
        )
    return archive[name] if cls is np.ndarray else json.loads(archive[name].item())
