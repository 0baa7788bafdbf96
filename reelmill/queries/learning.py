"""Entry points for training age regressors and scoring with saved models."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.folders import new_temp_path
from reelmill.learning import inputs
from reelmill.learning.training import DEEP, SMALL
from reelmill.operators.split import random_split
from reelmill.plans import apply, learn, tune
from reelmill.sources.inputs import read_feature_rows, read_input
from reelmill.sources.models import explode_weights


def _build_experiment_without_ids(
    spark: SparkSession, data_dir: str
) -> learn.Experiment:
    return learn.Experiment.of(
        read_feature_rows(spark, data_dir), exclude=inputs.ID_COLUMNS
    )


def _read_features_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_feature_rows(spark, data_dir), read_input(
        spark, data_dir, "stored_models"
    )


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row into a nine-element feature vector and a label."""
    return inputs.assemble_features_and_label(read_feature_rows(spark, data_dir))


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows to train, validation and test sets using a reproducible random split with exact sizes."""
    features = read_input(spark, data_dir, "feature_rows")
    return features.select(
        inputs.KEY_COLUMN,
        random_split(features, inputs.KEY_COLUMN).column.alias("split"),
    )


def train_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the deep network, and return the split, label and prediction for every row used."""
    return learn.train_age_model(
        read_feature_rows(spark, data_dir), new_temp_path(spark, "learned")
    )


def tune_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the deep network over three (epoch limit, batch size) pairs and save the best model by validation loss."""
    candidates = [
        tune.Candidate(25, 32),
        tune.Candidate(10, 32),
        tune.Candidate(25, 128),
    ]
    features = read_feature_rows(spark, data_dir)
    folder = new_temp_path(spark, "tuned")
    return tune.tune_age_model(features, folder, candidates, test_share=0.25, seed=7)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deep network's training and validation errors per epoch, up to early stopping."""
    experiment = learn.Experiment.of(read_feature_rows(spark, data_dir))
    return learn.record_history(experiment, DEEP, new_temp_path(spark, "learned"))


def train_small_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the small network without the id columns and return its test set predictions."""
    return learn.predict_test_rows(
        _build_experiment_without_ids(spark, data_dir),
        SMALL,
        new_temp_path(spark, "learned"),
    )


def compare_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a constant baseline and the small and deep networks on one split, marking the best by validation loss."""
    return learn.compare_training_configs(
        _build_experiment_without_ids(spark, data_dir), [SMALL, DEEP]
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation losses of an uninterrupted run and a run stopped after epoch 3 and resumed."""
    return learn.compare_resumed_training(
        lambda: _build_experiment_without_ids(spark, data_dir),
        SMALL,
        new_temp_path(spark, "learned"),
    )


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the small network, then return its reloaded weights, one per row."""
    models = learn.fit_and_save(
        _build_experiment_without_ids(spark, data_dir),
        SMALL,
        new_temp_path(spark, "learned"),
    )
    return explode_weights(models).drop("model_name")


def refit_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved small network on the feature rows and return its errors after each full-batch step."""
    return apply.refit_model(
        *_read_features_and_models(spark, data_dir),
        SMALL.name,
        new_temp_path(spark, "refitted")
    )


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with each saved network and store the predictions."""
    return apply.store_predictions(
        *_read_features_and_models(spark, data_dir), new_temp_path(spark, "scored")
    )


def score_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the loaded catalogue's complete episodes with the saved deep network and store the predicted ages."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("movies", "episodes", "stored_models")
    )
    return apply.score_catalog(*tables, DEEP.name, new_temp_path(spark, "scored"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's MSE, MAE and RMSE on the feature rows, alongside a constant baseline."""
    return apply.evaluate_models(*_read_features_and_models(spark, data_dir))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved network's first ten predictions with the actual ages."""
    return apply.sample_predictions(*_read_features_and_models(spark, data_dir))


def errors_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved deep network's errors per movie to identify the series with the largest errors."""
    return apply.errors_by_movie(*_read_features_and_models(spark, data_dir), DEEP.name)
