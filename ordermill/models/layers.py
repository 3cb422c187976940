"""Registry of models by warehouse layer, and functions to build them."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models.facts import weighted_items
from ordermill.models.intermediate import INTERMEDIATE_MODELS
from ordermill.models.marts import MART_MODELS, mart_order_performance
from ordermill.models.staging import STAGING_MODELS
from ordermill.session import run_in_parallel
from ordermill.sources.schemas import RAW_SCHEMAS
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import Source, has_model

MODELS = {
    model_fn.__name__: model_fn
    for model_fn in (*STAGING_MODELS, *INTERMEDIATE_MODELS, *MART_MODELS)
}

LAYERS = {
    "raw": tuple(RAW_SCHEMAS),
    "staging": tuple(model_fn.__name__ for model_fn in STAGING_MODELS),
    "intermediate": tuple(model_fn.__name__ for model_fn in INTERMEDIATE_MODELS),
    "marts": tuple(model_fn.__name__ for model_fn in MART_MODELS),
}


def _build_layer(
    spark: SparkSession, source: Source, layer: str
) -> dict[str, DataFrame]:
    return {name: MODELS[name](spark, source) for name in LAYERS[layer]}


def _get_existing_tables(source: Source, layer: str) -> dict[str, DataFrame]:
    return {name: source[name] for name in LAYERS[layer] if has_model(source, name)}


def build_all_marts(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return the five marts by name. If any must be built, the shared order and item joins are materialized once."""
    inputs = _get_existing_tables(source, "marts")
    if len(inputs) < len(MART_MODELS):
        inputs |= _build_layer(spark, source, "staging")
        shared_models = [
            model_fn
            for model_fn in (mart_order_performance, weighted_items)
            if model_fn.__name__ not in inputs
        ]
        materialized = run_in_parallel(
            spark, lambda model_fn: materialize(model_fn(spark, inputs)), shared_models
        )
        inputs |= {
            model_fn.__name__: df for model_fn, df in zip(shared_models, materialized)
        }
    return _build_layer(spark, inputs, "marts")


def build_all_models(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return all fifteen models by name."""
    staging = _build_layer(spark, source, "staging")
    intermediate = _build_layer(
        spark, staging | _get_existing_tables(source, "intermediate"), "intermediate"
    )
    return (
        staging
        | intermediate
        | build_all_marts(spark, staging | _get_existing_tables(source, "marts"))
    )
