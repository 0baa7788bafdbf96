"""Batch scoring, evaluation and fine-tuning of saved models."""

from pyspark.sql import DataFrame

from reelmill.folders import write_parquet
from reelmill.learning.inputs import KEY_COLUMN
from reelmill.learning.scoring import (
    compute_error_metrics,
    predict_first_rows,
    score,
    score_with_models,
)
from reelmill.learning.training import refit
from reelmill.operators.sizing import repartition_small_input
from reelmill.operators.stacking import create_small_dataframe, union_with_labels
from reelmill.plans.prepare import fit_catalog
from reelmill.schemas import LABEL
from reelmill.sources.models import load_network, load_networks, write_model


def store_predictions(
    features: DataFrame, models: DataFrame, output_dir: str
) -> DataFrame:
    """Score every row with every model, overwrite the ``predictions`` table, and return it."""
    scored = score_with_models(repartition_small_input(features), load_networks(models))
    return write_parquet(
        scored.select("model_name", KEY_COLUMN, "prediction"),
        f"{output_dir}/predictions",
    )


def score_catalog(
    movies: DataFrame,
    episodes: DataFrame,
    models: DataFrame,
    model_name: str,
    output_dir: str,
) -> DataFrame:
    """Prepare catalogue features, predict ages with one model, overwrite the ``predictions`` table, and return it."""
    network = load_network(models, model_name)
    scored = score(fit_catalog(movies, episodes).features(with_title=True), network)
    return write_parquet(
        scored.select(KEY_COLUMN, "title", LABEL, "prediction"),
        f"{output_dir}/predictions",
    )


def evaluate_models(features: DataFrame, models: DataFrame) -> DataFrame:
    """Return each model's error metrics and a constant baseline's MSE. Every model gets a row, even on empty input."""
    scored = score_with_models(repartition_small_input(features), load_networks(models))
    metrics = compute_error_metrics(
        scored.unionByName(models.select("model_name"), allowMissingColumns=True),
        ["model_name"],
    )
    return metrics.select(
        "model_name",
        "scored_rows",
        "skipped_rows",
        "mse",
        "mae",
        "rmse",
        "baseline_mse",
    )


def sample_predictions(features: DataFrame, models: DataFrame) -> DataFrame:
    """Return each model's first ten predictions alongside the labels."""
    samples = {
        name: predict_first_rows(features, network)
        for name, network in load_networks(models).items()
    }
    return union_with_labels(samples, "model_name")


def errors_by_movie(
    features: DataFrame, models: DataFrame, model_name: str
) -> DataFrame:
    """Return one model's error metrics per ``movie_id``, skipping rows with a missing ID or model input."""
    network = load_network(models, model_name)
    scorable = repartition_small_input(
        features.dropna(subset=["movie_id", *network.inputs])
    )
    return compute_error_metrics(score(scorable, network), ["movie_id"]).selectExpr(
        "movie_id",
        "scored_rows AS row_count",
        "mean_age",
        "mean_prediction",
        "mae",
        "rmse",
        "worst_error",
    )


def refit_model(
    features: DataFrame, models: DataFrame, model_name: str, output_dir: str
) -> DataFrame:
    """Fine-tune a model, overwrite the ``refitted_model`` table, and return per-epoch metrics starting at epoch 0."""
    spark = features.sparkSession
    result = refit(features, load_network(models, model_name))
    write_model(spark, f"{output_dir}/refitted_model", model_name, result.network)
    epoch_metrics = [
        (epoch, result.row_count, *errors) for epoch, errors in enumerate(result.errors)
    ]
    return create_small_dataframe(
        spark, epoch_metrics, "epoch int, row_count bigint, mse double, mae double"
    )
