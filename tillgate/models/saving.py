"""Persistence of trained models in the store."""

from typing import TypeVar

from pyspark.ml import Model

from tillgate.sources.store import Store

M = TypeVar("M", bound=Model)


def save_and_reload(store: Store, name: str, model: M) -> M:
    """Save and reload the model so that scoring uses the persisted version."""
    path = f"{store.root}/models/{name}"
    model.write().overwrite().save(path)
    return type(model).load(path)
