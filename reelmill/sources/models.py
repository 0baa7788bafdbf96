"""Model persistence: a Parquet table with one row per model, holding its input names, layer config and weights."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill import schemas
from reelmill.folders import write_parquet
from reelmill.learning.network import NORM_TENSORS, Layer, Network
from reelmill.operators.stacking import create_small_dataframe


def write_model(spark: SparkSession, folder: str, name: str, network: Network) -> None:
    """Save a model as a single-row Parquet table, overwriting the folder."""
    layers = [
        {"kind": layer.kind, "activation": layer.activation, "rate": layer.rate}
        | {tensor_name: tensor.tolist() for tensor_name, tensor in tensors.items()}
        for layer, tensors in zip(network.layers, network.tensors())
    ]
    write_parquet(
        create_small_dataframe(spark, [(name, network.inputs, layers)], schemas.MODELS),
        folder,
    )


def read_models(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.MODELS).parquet(folder)


def load_networks(models: DataFrame) -> dict[str, Network]:
    """Collect all models to the driver, keyed by name. The table's size depends on the networks, not data volume."""
    return {
        row["model_name"]: _deserialize_network(row)
        for row in models.toArrow().sort_by("model_name").to_pylist()
    }


def load_network(models: DataFrame, name: str) -> Network:
    """Load a model by name, raising KeyError if it is not in the table."""
    return load_networks(models.filter(F.col("model_name") == name))[name]


def _deserialize_network(row: Mapping) -> Network:
    layers = tuple(
        Layer(
            layer["kind"],
            len(layer["bias"]) if layer["bias"] else None,
            layer["activation"],
            layer["rate"],
        )
        for layer in row["layers"]
    )
    network = Network.initial(tuple(row["inputs"]), layers, seed=0)
    for stored_layer, tensors in zip(row["layers"], network.tensors()):
        for name, tensor in tensors.items():
            if np.shape(stored_layer[name]) != tensor.shape:
                raise ValueError(
                    f"model {row['model_name']!r}: a {name} does not have the shape {tensor.shape}"
                )
            tensor[:] = stored_layer[name]
    return network


def explode_weights(models: DataFrame) -> DataFrame:
    """Return one row per weight. Non-dropout layers are numbered from 1; ``input_index`` is 0 except for kernels."""
    vectors = (f"'{name}', array(col.{name})" for name in ("bias", *NORM_TENSORS))
    matrices = ", ".join(["'kernel', col.kernel", *vectors])
    return (
        models.selectExpr(
            "model_name", "posexplode(filter(layers, layer -> layer.kind != 'dropout'))"
        )
        .selectExpr(
            "model_name",
            "pos + 1 AS layer",
            f"explode(map({matrices})) AS (tensor, matrix)",
        )
        .selectExpr(
            "model_name",
            "layer",
            "tensor",
            "posexplode(matrix) AS (input_index, weights)",
        )
        .selectExpr(
            "model_name",
            "layer",
            "tensor",
            "input_index",
            "posexplode(weights) AS (unit, weight)",
        )
    )
