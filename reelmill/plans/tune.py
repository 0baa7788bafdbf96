"""Hyperparameter tuning: select an age regressor's epoch limit and batch size by validation loss."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.learning.scoring import compute_error_metrics, score_with_models
from reelmill.learning.training import (
    DEEP,
    TrainingConfig,
    TrainingRun,
    TrainingSet,
    fit,
    continue_training,
    training_set,
)
from reelmill.operators.sizing import repartition_small_input
from reelmill.operators.split import SPLITS, TEST
from reelmill.operators.stacking import create_small_dataframe
from reelmill.plans.learn import Experiment, build_history_table
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import write_csv
from reelmill.sources.models import write_model


class Candidate(NamedTuple):
    max_epochs: int
    batch_size: int


_SETTINGS_SCHEMA = "max_epochs int, batch_size int, test_share double, seed bigint, learning_rate double, shard_rows bigint"
_RESULT_SCHEMA = (
    "max_epochs int, batch_size int, train_rows bigint, validation_rows bigint, test_rows bigint, epochs_run int,"
    " best_epoch int, val_mse double, test_mse double, test_mae double, test_variance double, chosen boolean"
)


def tune_age_model(
    features: DataFrame,
    folder: str,
    candidates: Sequence[Candidate],
    test_share: float = 0.2,
    seed: int = 42,
    network: TrainingConfig = DEEP,
) -> DataFrame:
    """Run the tuning job: train every candidate on the same split and return one row of metrics per candidate.

    The candidate with the lowest validation loss is marked ``chosen``, with ties broken by list order; the test set
    is not used for selection. Under ``folder``, overwrites the Parquet table ``model`` and the CSV folder ``settings``
    with the best candidate, and ``history`` with all candidates' epochs. If there are too few rows to train on,
    writes nothing and returns an empty DataFrame.
    """
    spark = features.sparkSession
    experiment = Experiment.of(features, seed=seed, test_share=test_share)
    if not (experiment.can_fit and candidates):
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)
    with training_set(
        experiment.rows, experiment.inputs, experiment.split, network.shard_rows
    ) as dataset:
        runs = _fit_candidates(
            dataset,
            replace(network, seed=seed),
            [Candidate(*candidate) for candidate in candidates],
        )
    val_losses = {
        candidate: run.history[run.best_epoch - 1].val_loss
        for candidate, run in runs.items()
    }
    best_candidate = min(val_losses, key=val_losses.get)

    def build_candidate_history(candidate: Candidate) -> DataFrame:
        param_columns = (
            F.lit(value).alias(name) for name, value in candidate._asdict().items()
        )
        return build_history_table(spark, runs[candidate]).select(*param_columns, "*")

    settings = [
        (*best_candidate, test_share, seed, network.learning_rate, network.shard_rows)
    ]
    test_predictions = score_with_models(
        repartition_small_input(experiment.rows_in(TEST)),
        {str(candidate): run.best for candidate, run in runs.items()},
    )
    metric_rows, *_ = run_concurrently(
        spark,
        compute_error_metrics(test_predictions, ["model_name"]).collect,
        lambda: write_model(
            spark, f"{folder}/model", network.name, runs[best_candidate].best
        ),
        lambda: write_csv(
            create_small_dataframe(spark, settings, _SETTINGS_SCHEMA),
            f"{folder}/settings",
        ),
        lambda: write_csv(
            reduce(DataFrame.union, map(build_candidate_history, runs)).coalesce(1),
            f"{folder}/history",
        ),
    )
    test_metrics = {
        row.model_name: (row.mse, row.mae, row.baseline_mse) for row in metric_rows
    }
    split_sizes = [experiment.split.sizes[name] for name in SPLITS]
    rows = [
        (
            *candidate,
            *split_sizes,
            len(run.history),
            run.best_epoch,
            val_losses[candidate],
            *test_metrics[str(candidate)],
            candidate == best_candidate,
        )
        for candidate, run in runs.items()
    ]
    return create_small_dataframe(spark, rows, _RESULT_SCHEMA)


def _fit_candidates(
    dataset: TrainingSet, config: TrainingConfig, candidates: Sequence[Candidate]
) -> dict[Candidate, TrainingRun]:
    """Train batch sizes concurrently. Within a batch size, each candidate resumes from the next shorter run."""

    def fit_batch_size(batch_size: int) -> dict[Candidate, TrainingRun]:
        shortest, *remaining = sorted(
            {
                candidate
                for candidate in candidates
                if candidate.batch_size == batch_size
            }
        )
        runs = {shortest: (run := fit(dataset, replace(config, **shortest._asdict())))}
        for candidate in remaining:
            runs[candidate] = run = continue_training(
                dataset, run, candidate.max_epochs
            )
        return runs

    batch_sizes = list({candidate.batch_size for candidate in candidates})
    runs_by_batch_size = dict(
        zip(
            batch_sizes,
            run_concurrently(
                dataset.spark, *(partial(fit_batch_size, size) for size in batch_sizes)
            ),
        )
    )
    return {
        candidate: runs_by_batch_size[candidate.batch_size][candidate]
        for candidate in candidates
    }
