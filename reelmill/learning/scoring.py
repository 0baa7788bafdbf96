"""Model scoring and error metrics for DataFrames."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.expressions import build_aliased_columns
from reelmill.learning.inputs import KEY_COLUMN, cast_to_doubles
from reelmill.learning.network import Network
from reelmill.operators.numbering import top_n_rows
from reelmill.schemas import LABEL

_ERROR_EXPR = f"(prediction - {LABEL})"


def prediction(df: DataFrame, network: Network) -> Column:
    """Return the prediction as a double column, null if any input is null. Only input columns are sent to Python."""

    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        null_mask = np.logical_or.reduce(
            [column.is_null().to_numpy(zero_copy_only=False) for column in columns]
        )
        inputs = np.column_stack(
            [column.fill_null(0.0).to_numpy() for column in columns]
        )
        return pa.array(network.predict(inputs), mask=null_mask)

    return predict(*cast_to_doubles(df, network.inputs))


def score(df: DataFrame, network: Network) -> DataFrame:
    """Add a ``prediction`` column to a batch or streaming DataFrame."""
    return df.withColumn("prediction", prediction(df, network))


def score_with_models(df: DataFrame, networks: Mapping[str, Network]) -> DataFrame:
    """Return one row per input row and network, with ``model_name`` and ``prediction``, in a single pass."""
    prediction_columns = {
        f"_output_{index}": prediction(df, network)
        for index, network in enumerate(networks.values())
    }
    model_columns = [
        F.col(column).alias(model_name)
        for column, model_name in zip(prediction_columns, networks)
    ]
    return df.withColumns(prediction_columns).unpivot(
        df.columns, model_columns, "model_name", "prediction"
    )


def compute_error_metrics(
    scored_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics over the rows that have a prediction, overall or per group.

    ``baseline_mse`` is the MSE of the best constant predictor, which is the population variance of the labels.
    """
    label_expr = f"if(prediction IS NULL, NULL, {LABEL})"
    metrics = {
        "scored_rows": "count(prediction)",
        "skipped_rows": f"count({KEY_COLUMN}) - count(prediction)",
        "mse": f"avg({_ERROR_EXPR} * {_ERROR_EXPR})",
        "mae": f"avg(abs{_ERROR_EXPR})",
        "rmse": f"sqrt(avg({_ERROR_EXPR} * {_ERROR_EXPR}))",
        "worst_error": f"max(abs{_ERROR_EXPR})",
        "baseline_mse": f"var_pop({label_expr})",
        "mean_age": f"avg({label_expr})",
        "mean_prediction": "avg(prediction)",
    }
    return scored_df.groupBy(*group_by).agg(*build_aliased_columns(metrics))


def predict_first_rows(df: DataFrame, network: Network, limit: int = 10) -> DataFrame:
    """Return the prediction and label for the first rows by key with no null inputs. Only those rows are scored."""
    first_rows_df = top_n_rows(
        df.dropna(subset=list(network.inputs)), [KEY_COLUMN], limit
    )
    return score(first_rows_df, network).select(
        "position", KEY_COLUMN, "prediction", LABEL
    )
