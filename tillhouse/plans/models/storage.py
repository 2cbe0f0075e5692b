"""Persist trained models to the data lake."""

from typing import TypeVar

from pyspark.ml import Model

from tillhouse.sources.lake import MODELS, Lake

M = TypeVar("M", bound=Model)


def save_model(lake: Lake, name: str, model: M) -> M:
    """Overwrite the saved model and return a reloaded copy, so that scoring uses exactly what was persisted."""
    path = lake.path(MODELS, name)
    model.write().overwrite().save(path)
    return type(model).load(path)
