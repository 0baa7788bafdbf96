"""Stage 5: split the feature rows, then train, evaluate and save an age regressor."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmill.folders import freeing_intermediates, materialize, write_parquet
from reelmill.learning.inputs import KEY_COLUMN, get_feature_columns
from reelmill.learning.network import Network
from reelmill.learning.scoring import (
    compute_error_metrics,
    prediction,
    score,
    score_with_models,
)
from reelmill.learning.training import (
    DEEP,
    TrainingConfig,
    TrainingRun,
    fit,
    training_set,
)
from reelmill.operators.numbering import top_n_rows
from reelmill.operators.sizing import repartition_small_input
from reelmill.operators.split import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    Split,
    random_split,
)
from reelmill.operators.stacking import create_small_dataframe
from reelmill.plans.profile import (
    count_labels,
    label_by_split,
    label_profile,
    label_sections,
)
from reelmill.plans.report import report_findings
from reelmill.schemas import LABEL, MODELS
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import write_csv
from reelmill.sources.feature_file import load_feature_file
from reelmill.sources.models import load_network, read_models, write_model

log = logging.getLogger(__name__)

PREDICTION_SAMPLE_SIZE = 10


@dataclass(frozen=True)
class Experiment:
    """Feature rows without nulls, the model's input columns, and the train/validation/test split."""

    rows: DataFrame
    inputs: tuple[str, ...]
    split: Split

    @classmethod
    def of(
        cls,
        features: DataFrame,
        exclude: Sequence[str] = (),
        seed: int = 42,
        test_share: float = 0.2,
    ) -> "Experiment":
        """Drop rows with nulls and split the rest. Excluded columns are not inputs, but are still checked for nulls."""
        feature_columns = get_feature_columns(features, exclude)
        complete_rows = features.dropna()
        return cls(
            complete_rows,
            feature_columns,
            random_split(complete_rows, KEY_COLUMN, seed, test_share),
        )

    @property
    def can_fit(self) -> bool:
        """Whether the train and validation splits are non-empty, which requires three rows at the default ratios."""
        return bool(self.split.sizes[TRAIN] and self.split.sizes[VALIDATION])

    def rows_in(self, split_name: str) -> DataFrame:
        """Return the rows of the train, validation or test split."""
        return self.rows.filter(self.split.column == split_name)

    def fit(
        self,
        recipe: TrainingConfig,
        checkpoint_folder: str | None = None,
        stop_after: int | None = None,
    ) -> TrainingRun:
        """Shard the rows and train with the given config; see ``reelmill.learning.training.fit``."""
        with training_set(
            self.rows, self.inputs, self.split, recipe.shard_rows
        ) as dataset:
            return fit(dataset, recipe, checkpoint_folder, stop_after)

    def errors(self, network: Network, split_name: str) -> Row:
        """Evaluate a network on the given split with ``compute_error_metrics``."""
        return compute_error_metrics(score(self.rows_in(split_name), network)).first()


def build_history_table(spark: SparkSession, run: TrainingRun | None) -> DataFrame:
    """Return one row per completed epoch; ``best`` marks the epoch whose weights were kept."""
    rows = [
        (epoch, *metrics, epoch == run.best_epoch)
        for epoch, metrics in enumerate(run.history if run else [], 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "epoch int, loss double, mae double, val_loss double, val_mae double, best boolean",
    )


def report_test_errors(test_predictions: DataFrame, folder: str) -> Row:
    """Compute the test error metrics, overwrite the ``metrics`` table, then log and return them."""
    metrics = write_parquet(
        compute_error_metrics(test_predictions), f"{folder}/metrics"
    ).first()
    log.info("test MSE %s, MAE %s, RMSE %s", metrics.mse, metrics.mae, metrics.rmse)
    return metrics


@freeing_intermediates()
def train_age_model(
    features: DataFrame,
    folder: str,
    recipe: TrainingConfig = DEEP,
    exclude: Sequence[str] = (),
    test_share: float = 0.2,
) -> DataFrame:
    """Run the training job and return the key, ``split``, label and ``prediction`` of every row used.

    Under ``folder`` it overwrites the Parquet tables ``model``, ``predictions``, ``metrics`` and ``report``, and the
    CSV folders ``findings``, ``label_profile``, ``label_by_split``, ``history`` and ``test_sample``. The report has the
    sections from ``label_sections``, plus ``test_errors`` with MSE, MAE and RMSE in ``error``. An interrupted run
    resumes from the ``state`` checkpoint. With too few rows to train a network, ``model`` is empty and the predictions
    and error metrics are null.
    """
    spark = features.sparkSession
    experiment = Experiment.of(features, exclude, recipe.seed, test_share)

    def profile_labels() -> DataFrame:
        label_counts = count_labels(features, experiment.split)
        included_counts = label_counts.filter("split IS NOT NULL")
        dropped_count = (
            label_counts.filter("split IS NULL").agg(F.sum("rows")).first()[0] or 0
        )
        split_sizes = {
            f"{name}_rows": size for name, size in experiment.split.sizes.items()
        }
        report_findings(
            spark, {"rows_left_out_for_nulls": dropped_count, **split_sizes}, folder
        )
        write_csv(label_profile(included_counts, "rows"), f"{folder}/label_profile")
        write_csv(label_by_split(included_counts, "rows"), f"{folder}/label_by_split")
        return materialize(label_sections(features, label_counts))

    def add_predictions(df: DataFrame) -> DataFrame:
        return (
            score(df, run.best.for_scoring())
            if run
            else df.withColumn("prediction", F.lit(None).cast("double"))
        )

    def evaluate() -> DataFrame:
        scored = add_predictions(repartition_small_input(experiment.rows)).withColumn(
            "split", experiment.split.column
        )
        predictions = write_parquet(
            scored.select(KEY_COLUMN, "split", LABEL, "prediction"),
            f"{folder}/predictions",
        )
        test_predictions = predictions.filter(F.col("split") == TEST)
        sample = top_n_rows(
            test_predictions, [KEY_COLUMN], PREDICTION_SAMPLE_SIZE
        ).select("position", KEY_COLUMN, "prediction", LABEL)
        run_concurrently(
            spark,
            lambda: write_report(test_predictions),
            lambda: write_csv(sample, f"{folder}/test_sample"),
        )
        return predictions

    def write_report(test_predictions: DataFrame) -> None:
        metrics = report_test_errors(test_predictions, folder)
        rows = [
            ("test_errors", position, metrics[name])
            for position, name in enumerate(("mse", "mae", "rmse"), 1)
        ]
        errors = create_small_dataframe(
            spark, rows, "section string, position bigint, error double"
        )
        write_parquet(
            sections.unionByName(errors, allowMissingColumns=True).coalesce(1),
            f"{folder}/report",
        )

    def save_model_and_history() -> None:
        if run:
            write_model(spark, f"{folder}/model", recipe.name, run.best)
        else:
            write_parquet(create_small_dataframe(spark, [], MODELS), f"{folder}/model")
        write_csv(build_history_table(spark, run), f"{folder}/history")

    def train() -> TrainingRun | None:
        return experiment.fit(recipe, f"{folder}/state") if experiment.can_fit else None

    run, sections = run_concurrently(spark, train, profile_labels)
    return run_concurrently(spark, evaluate, save_model_and_history)[0]


@freeing_intermediates()
def train_from_csv(
    spark: SparkSession,
    path: str,
    folder: str,
    network: TrainingConfig = DEEP,
    exclude: Sequence[str] = (),
    *,
    test_share: float = 0.2,
    seed: int = 42,
    epochs: int = 25,
    batch_size: int = 32,
) -> DataFrame:
    """Run the training job on a feature CSV and return its ``report``. Fails if the file or label column is missing."""
    recipe = replace(network, seed=seed, max_epochs=epochs, batch_size=batch_size)
    train_age_model(load_feature_file(spark, path), folder, recipe, exclude, test_share)
    return spark.read.parquet(f"{folder}/report")


def record_history(
    experiment: Experiment, recipe: TrainingConfig, folder: str
) -> DataFrame:
    """Train a network and overwrite the ``history`` table. ``kept_val_loss`` is recomputed from the best weights."""
    run = experiment.fit(recipe)
    best_val_loss = F.lit(experiment.errors(run.best, VALIDATION).mse)
    history = build_history_table(experiment.rows.sparkSession, run).withColumn(
        "kept_val_loss", best_val_loss
    )
    return write_parquet(history, f"{folder}/history")


def predict_test_rows(
    experiment: Experiment, recipe: TrainingConfig, folder: str
) -> DataFrame:
    """Train a network, overwrite ``predictions`` and ``metrics`` for the test split, and return the predictions."""
    scored = score(experiment.rows_in(TEST), experiment.fit(recipe).best)
    predictions = write_parquet(
        scored.select(KEY_COLUMN, LABEL, "prediction"), f"{folder}/predictions"
    )
    report_test_errors(predictions, folder)
    return predictions


def fit_and_save(
    experiment: Experiment, recipe: TrainingConfig, folder: str
) -> DataFrame:
    """Train a network, overwrite the ``model`` table, verify predictions match after reloading, and return the table."""
    spark = experiment.rows.sparkSession
    network = experiment.fit(recipe).best
    write_model(spark, f"{folder}/model", recipe.name, network)
    models = read_models(spark, f"{folder}/model")
    validation_rows = experiment.rows_in(VALIDATION)
    abs_diff = F.abs(
        prediction(validation_rows, load_network(models, recipe.name))
        - prediction(validation_rows, network)
    )
    if validation_rows.agg(F.max(abs_diff)).first()[0] > 1e-9:
        raise RuntimeError(
            f"the model saved under {folder} does not predict like the fitted one"
        )
    return models


def compare_training_configs(
    experiment: Experiment, recipes: Sequence[TrainingConfig]
) -> DataFrame:
    """Train each config on the same shards and compare it with a baseline that predicts the training label ``mean``.

    The candidate with the lowest validation MSE is marked ``chosen``; ties go to the one with fewer parameters.
    """
    spark = experiment.rows.sparkSession
    split = experiment.split
    with training_set(
        experiment.rows, experiment.inputs, split, recipes[0].shard_rows
    ) as dataset:
        runs = run_concurrently(
            spark, *(partial(fit, dataset, recipe) for recipe in recipes)
        )
    networks = {run.recipe.name: run.best for run in runs}
    rows_with_split = experiment.rows.withColumn("split", split.column)
    held_out = repartition_small_input(
        rows_with_split.filter(F.col("split").isin(VALIDATION, TEST))
    )
    baseline = held_out.withColumns(
        {"model_name": F.lit("mean"), "prediction": F.lit(dataset.label_mean)}
    )
    metrics = compute_error_metrics(
        baseline.unionByName(score_with_models(held_out, networks)),
        ["model_name", "split"],
    )
    errors = {(row.model_name, row.split): row for row in metrics.collect()}

    parameter_counts = {"mean": 1} | {
        name: network.values.size for name, network in networks.items()
    }
    best_name = min(
        parameter_counts,
        key=lambda name: (errors[name, VALIDATION].mse, parameter_counts[name]),
    )

    def build_result_row(name: str) -> tuple:
        split_sizes = map(split.sizes.get, SPLITS)
        val_metrics = errors[name, VALIDATION]
        test_metrics = errors[name, TEST]
        return (
            name,
            parameter_counts[name],
            *split_sizes,
            val_metrics.mse,
            test_metrics.mse,
            test_metrics.mae,
            name == best_name,
        )

    return create_small_dataframe(
        spark,
        [build_result_row(name) for name in parameter_counts],
        "candidate string, parameter_count bigint, train_rows bigint, validation_rows bigint, test_rows bigint,"
        " val_mse double, test_mse double, test_mae double, chosen boolean",
    )


def compare_resumed_training(
    create_experiment: Callable[[], Experiment],
    recipe: TrainingConfig,
    folder: str,
    stop_after: int = 3,
) -> DataFrame:
    """Compare the validation losses of an uninterrupted run with those of a run that is stopped and resumed.

    The resumed run calls ``create_experiment`` again, so it depends only on the input and the ``state`` checkpoint.
    """
    experiment = create_experiment()

    def stop_and_resume() -> TrainingRun:
        experiment.fit(recipe, f"{folder}/state", stop_after)
        return create_experiment().fit(recipe, f"{folder}/state")

    spark = experiment.rows.sparkSession
    uninterrupted, resumed = run_concurrently(
        spark, lambda: experiment.fit(recipe), stop_and_resume
    )
    rows = [
        (
            epoch,
            metrics.val_loss,
            resumed_metrics.val_loss,
            epoch > resumed.resumed_after,
        )
        for epoch, (metrics, resumed_metrics) in enumerate(
            zip(uninterrupted.history, resumed.history, strict=True), 1
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "epoch int, val_loss double, resumed_val_loss double, after_restart boolean",
    )
