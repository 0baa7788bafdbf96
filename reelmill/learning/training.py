"""Distributed training by local updates and parameter averaging (Zinkevich et al. 2010; McMahan et al. 2017).

In each epoch, every shard starts from the global state and runs mini-batch Adam over its own rows. Spark then
averages the weights, Adam's moments and the normalisation statistics, weighted by row count. Only that state
leaves the executors; rows are never collected.
"""

import hashlib
import io
import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reelmill import folders
from reelmill.learning.network import Adam, Block, Layer, Network
from reelmill.learning.shards import Shard, Shards, Sums, MultiShardMeasure
from reelmill.operators.split import TEST, TRAIN, VALIDATION, Split
from reelmill.schemas import LABEL

log = logging.getLogger(__name__)

# A column whose standard deviation is below this fraction of its mean is constant up to floating-point noise.
NEGLIGIBLE_SPREAD = 1e-9
SHARD_ROWS = 5_000
# Limits on the shards that a task trains together: shard count, total rows and total outputs per layer.
SHARDS_IN_STEP = 16
ROWS_IN_STEP = 100_000
OUTPUTS_IN_STEP = 65_536


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    ``batch_size`` is per shard, and a shard has ``shard_rows`` training rows regardless of dataset size. An epoch thus
    takes ``shard_rows / batch_size`` steps, or fewer if all rows fit in one shard, and more rows mean more shards in
    parallel. Larger shards make more progress per epoch; smaller ones use more cores.
    """

    name: str
    layers: tuple[Layer, ...]
    learning_rate: float
    batch_size: int = 32
    max_epochs: int = 25
    patience: int = 5
    seed: int = 42
    shard_rows: int = SHARD_ROWS

    def __post_init__(self):
        if min(self.batch_size, self.max_epochs, self.patience, self.shard_rows) < 1:
            raise ValueError(
                "batch size, epochs, patience and shard size must be at least 1"
            )

    @property
    def shards_in_step(self) -> int:
        """The number of shards a task trains together in vectorised NumPy calls. Does not affect results."""
        outputs_per_batch = self.batch_size * max(
            layer.units or 1 for layer in self.layers
        )
        return max(
            min(
                SHARDS_IN_STEP,
                ROWS_IN_STEP // self.shard_rows,
                OUTPUTS_IN_STEP // outputs_per_batch,
            ),
            1,
        )


# The two age regressors.
DEEP = TrainingConfig(
    "deep",
    (
        Layer("dense", 256, "relu"),
        Layer("batch_norm"),
        Layer("dropout", rate=0.3),
        Layer("dense", 128, "relu"),
        Layer("batch_norm"),
        Layer("dropout", rate=0.3),
        Layer("dense", 64, "relu"),
        Layer("dense", 1, "linear"),
    ),
    learning_rate=0.0001,
)
SMALL = TrainingConfig(
    "small",
    (
        Layer("dense", 64, "relu"),
        Layer("dropout", rate=0.2),
        Layer("dense", 1, "linear"),
    ),
    learning_rate=0.001,
)
RECIPES = {recipe.name: recipe for recipe in (DEEP, SMALL)}


class EpochMetrics(NamedTuple):
    """MSE and MAE on the training rows during an epoch, and on the validation rows after it."""

    loss: float
    mae: float
    val_loss: float
    val_mae: float


@dataclass(frozen=True)
class TrainingSet:
    """Sharded training and validation rows, with statistics of the training rows. Test rows are excluded."""

    spark: SparkSession
    shards: Shards
    inputs: tuple[str, ...]
    sizes: dict[str, int]
    mean: np.ndarray
    deviation: np.ndarray
    label_mean: float


@contextmanager
def training_set(
    rows: DataFrame, inputs: Sequence[str], split: Split, shard_rows: int = SHARD_ROWS
) -> Iterator[TrainingSet]:
    """Yield a sharded training set that is valid inside the ``with`` block. The rows must not contain nulls."""
    train_count = split.sizes[TRAIN]
    if not train_count or not split.sizes[VALIDATION]:
        raise ValueError(f"too few rows without nulls to fit a network: {split.sizes}")
    with Shards(
        rows.filter(split.column != TEST),
        inputs,
        train_count,
        shard_rows,
        split.column == VALIDATION,
    ) as shards:
        mean = (
            shards.total(lambda shard_id, train, held_out: {"sum": train.sum(0)})["sum"]
            / train_count
        )
        if not np.isfinite(mean).all():
            raise ValueError("training rows must hold no null, NaN or infinite value")
        sum_of_squares = shards.total(
            lambda shard_id, train, held_out: {"sum": np.square(train - mean).sum(0)}
        )["sum"]
        label_mean, mean, std = (
            float(mean[-1]),
            mean[:-1],
            np.sqrt(sum_of_squares[:-1] / train_count),
        )
        std = np.where(
            std > NEGLIGIBLE_SPREAD * abs(mean), std, np.maximum(abs(mean), 1)
        )
        yield TrainingSet(
            rows.sparkSession, shards, tuple(inputs), split.sizes, mean, std, label_mean
        )


@dataclass
class TrainingRun:
    """The full state of a training run. ``best`` is the network from the best epoch and takes unscaled inputs."""

    recipe: TrainingConfig
    optimizer: Adam
    best: Network
    history: list[EpochMetrics] = field(default_factory=list)
    resumed_after: int = 0

    @property
    def best_epoch(self) -> int:
        """The earliest epoch (1-based) with the lowest validation loss, or 0 if no epoch has run."""
        losses = [metrics.val_loss for metrics in self.history]
        return losses.index(min(losses)) + 1 if losses else 0

    @property
    def epochs_left(self) -> int:
        """The number of epochs remaining if the validation loss does not improve."""
        return min(
            self.recipe.max_epochs, self.best_epoch + self.recipe.patience
        ) - len(self.history)


def fit(
    data: TrainingSet,
    recipe: TrainingConfig,
    state_folder: str | None = None,
    stop_after: int | None = None,
) -> TrainingRun:
    """Train for up to ``max_epochs``, stopping early after ``patience`` epochs without a lower validation loss.

    If ``state_folder`` is set, a checkpoint is saved after every epoch, and a run with the same config and data
    resumes from the latest one. ``stop_after`` interrupts the run after that epoch.
    """
    if recipe.shard_rows != data.shards.shard_rows:
        raise ValueError(
            f"the recipe asks for shards of {recipe.shard_rows} rows, not {data.shards.shard_rows}"
        )
    network = Network.initial(data.inputs, recipe.layers, recipe.seed)
    run = TrainingRun(
        recipe,
        Adam.start(network.with_values(network.values.astype(np.float32))),
        network,
    )
    if state_folder:
        state_folder = f"{state_folder}/{_compute_run_fingerprint(data, recipe)}"
        _restore_checkpoint(data.spark, state_folder, run)
    return _train(data, run, state_folder, stop_after)


def continue_training(
    data: TrainingSet, run: TrainingRun, max_epochs: int
) -> TrainingRun:
    """Resume a copy of ``run`` with a higher epoch limit. The result matches ``fit`` with that limit."""
    optimizer = run.optimizer.unpack(run.optimizer.pack())
    return _train(
        data,
        TrainingRun(
            replace(run.recipe, max_epochs=max_epochs),
            optimizer,
            run.best,
            list(run.history),
        ),
    )


def _train(
    data: TrainingSet,
    run: TrainingRun,
    state_folder: str | None = None,
    stop_after: int | None = None,
) -> TrainingRun:
    sums: Sums = {}
    while (
        epochs_left := min(run.epochs_left, (stop_after or math.inf) - len(run.history))
    ) > 0:
        train_sums = (
            sums
            if "state" in sums
            else _pass(data, run, train_epoch=len(run.history) + 1)
        )
        run.optimizer = run.optimizer.unpack(train_sums["state"])
        network = run.optimizer.network.for_raw_inputs(data.mean, data.deviation)
        # If the next epoch will run regardless of this validation result, train it in the same Spark job.
        sums = _pass(
            data,
            run,
            train_epoch=len(run.history) + 2 if epochs_left > 1 else None,
            validate=network,
        )
        metrics = EpochMetrics(
            *train_sums["train_errors"].tolist(), *sums["validation_errors"].tolist()
        )
        if not np.isfinite(metrics).all():
            raise FloatingPointError(f"training diverged: {metrics}")
        run.history.append(metrics)
        if run.best_epoch == len(run.history):
            run.best = network
        if state_folder:
            _save_checkpoint(data.spark, state_folder, run)
        log.info(
            "%s, epoch %d: %s", run.recipe.name, len(run.history), metrics._asdict()
        )
    return run


def _pass(
    data: TrainingSet,
    run: TrainingRun,
    train_epoch: int | None,
    validate: Network | None = None,
) -> Sums:
    """Run one Spark job to train an epoch from the run's state, evaluate a network on the validation rows, or both."""
    optimizer = run.optimizer
    mean = data.mean
    std = data.deviation
    split_sizes = data.sizes
    seed = run.recipe.seed
    batch_size = run.recipe.batch_size
    learning_rate = run.recipe.learning_rate
    validate = validate and validate.for_scoring()

    def compute_partial_metrics(errors: np.ndarray, split: str) -> np.ndarray:
        return (
            np.array(
                [np.square(errors, dtype=float).sum(), abs(errors).sum(dtype=float)]
            )
            / split_sizes[split]
        )

    def prepare_block(shard_id: int, train: np.ndarray) -> Block:
        x = ((train[:, :-1] - mean) / std).astype(np.float32)
        y = train[:, -1].astype(np.float32)
        return x, y, np.random.default_rng([seed, train_epoch, shard_id])

    def process_shards(shards: list[Shard]) -> list[Sums]:
        results = [{} for _ in shards]
        if validate:
            for sums, (_, _, held_out) in zip(results, shards):
                errors = validate.predict(held_out[:, :-1]) - held_out[:, -1]
                sums["validation_errors"] = compute_partial_metrics(errors, VALIDATION)
        if train_epoch:
            replicas = optimizer.run_copies(
                [prepare_block(shard_id, train) for shard_id, train, _ in shards],
                batch_size,
                learning_rate,
            )
            for sums, (local_state, errors) in zip(results, replicas):
                sums["train_errors"] = compute_partial_metrics(errors, TRAIN)
                sums["state"] = local_state.pack() * (len(errors) / split_sizes[TRAIN])
        return results

    return data.shards.total(
        MultiShardMeasure(run.recipe.shards_in_step, process_shards)
    )


def _compute_run_fingerprint(data: TrainingSet, recipe: TrainingConfig) -> str:
    """Hash the config and dataset statistics, so that a run only resumes from a matching checkpoint."""
    components = (
        recipe,
        data.inputs,
        data.sizes,
        data.mean.tolist(),
        data.deviation.tolist(),
        data.label_mean,
    )
    return hashlib.sha256(repr(components).encode()).hexdigest()[:16]


def _save_checkpoint(spark: SparkSession, folder: str, run: TrainingRun) -> None:
    buffer = io.BytesIO()
    np.savez(
        buffer,
        optimizer=run.optimizer.pack(),
        best=run.best.values,
        history=np.array(run.history),
    )
    folders.create_file_atomically(
        spark, f"{folder}/epoch-{len(run.history):06d}.npz", buffer.getvalue()
    )


def _restore_checkpoint(spark: SparkSession, folder: str, run: TrainingRun) -> None:
    if path := folders.find_last_file(spark, folder, "*.npz"):
        checkpoint = np.load(io.BytesIO(folders.read_file(spark, path)))
        run.optimizer, run.best = run.optimizer.unpack(
            checkpoint["optimizer"]
        ), run.best.with_values(checkpoint["best"])
        run.history = [
            EpochMetrics(*metrics) for metrics in checkpoint["history"].tolist()
        ]
        run.resumed_after = len(run.history)
        log.info("%s: resuming after epoch %d", run.recipe.name, run.resumed_after)


class RefitResult(NamedTuple):
    """A fine-tuned network, the number of rows used, and their (MSE, MAE) before the first step and after each."""

    network: Network
    row_count: int
    errors: list[tuple[float, float]]


def refit(
    rows: DataFrame, network: Network, epochs: int = 25, learning_rate: float = 0.001
) -> RefitResult:
    """Fine-tune a copy of the network with one full-batch Adam step per epoch, skipping rows with nulls."""
    rows = rows.dropna(subset=[*network.inputs, LABEL])
    row_count = rows.count()
    optimizer = Adam.start(network)
    history = []
    tuned_network = optimizer.network

    def sum_errors(errors: np.ndarray) -> Sums:
        return {"errors": np.array([errors @ errors, abs(errors).sum()])}

    def compute_gradient(
        shard_id: int, train: np.ndarray, held_out: np.ndarray
    ) -> Sums:
        gradient, errors = tuned_network.gradient(train[:, :-1], train[:, -1])
        return {"gradient": gradient, **sum_errors(errors)}

    def evaluate_shard(shard_id: int, train: np.ndarray, held_out: np.ndarray) -> Sums:
        return sum_errors(tuned_network.predict(train[:, :-1]) - train[:, -1])

    if row_count:
        with Shards(rows, network.inputs, row_count, SHARD_ROWS) as shards:
            for epoch in range(epochs + 1):
                sums = shards.total(
                    compute_gradient if epoch < epochs else evaluate_shard
                )
                history.append(tuple((sums["errors"] / row_count).tolist()))
                if epoch < epochs:
                    optimizer.step(sums["gradient"] / row_count, learning_rate)
    return RefitResult(tuned_network, row_count, history)
