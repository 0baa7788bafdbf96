"""Each pass over the shards runs about one task per core, and its sums are independent of shard-to-task assignment."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from reelmill import schemas
from reelmill.learning import shards as sharding
from reelmill.learning import training
from reelmill.learning.network import Network
from reelmill.learning.shards import Shards
from reelmill.learning.training import DEEP, SMALL
from reelmill.plans import end_to_end, learn, tune
from reelmill.queries import listing
from reelmill.sources.csv_files import write_csv
from tests.support import write_input

TRAINING_CONFIG = replace(SMALL, max_epochs=2, shard_rows=10)


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def features(spark, cores):
    """Return enough synthetic feature rows for several shards per core."""
    return spark.range(50 * cores).selectExpr(
        "id AS episode_id",
        "id DIV 10 AS movie_id",
        "sin(id) AS release_year_episode",
        "string(id % 9) AS episode_number",
        "cos(id) AS release_year_movie",
        "double(id % 5) AS season",
        "double(id % 9) AS episode",
        "1 / (1 + id % 3) AS title_freq_enc",
        "1 / (1 + id % 4) AS episode_title_freq_enc",
        "double(id % 7) AS movie_age",
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the task count and shard count of each pass."""
    recorded_passes, original_total = [], Shards.total

    def recording_total(shards, measure):
        recorded_passes.append((shards._packed.rdd.getNumPartitions(), shards.count))
        return original_total(shards, measure)

    monkeypatch.setattr(Shards, "total", recording_total)
    return recorded_passes


def assert_single_task_wave(passes, cores):
    assert passes and all(
        num_tasks <= cores < num_shards for num_tasks, num_shards in passes
    )


def test_sums_are_identical_when_aggregation_groups_span_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FAN_IN", 4)
    partial_sums = np.random.default_rng(0).normal(size=(30, 200)).astype(np.float32)
    expected = list(partial_sums)
    while len(expected) > 1:
        expected = [
            sum(expected[start : start + 4]) for start in range(0, len(expected), 4)
        ]

    for cores in (2, 4, 5, 10):
        monkeypatch.setattr(sharding, "task_count", lambda spark, cores=cores: cores)
        with Shards(
            spark.range(900).selectExpr("id AS episode_id", "0d AS movie_age"),
            [],
            900,
            30,
        ) as shards:
            sums = shards.total(
                lambda shard, train, val: {
                    "part": partial_sums[shard],
                    "rows": len(train),
                }
            )
            assert (shards.tasks, sums["rows"]) == (cores, 900)
            assert np.array_equal(sums["part"], expected[0])


def test_tuning_runs_one_task_wave_per_pass(features, passes, cores, tmp_path):
    assert (
        tune.tune_age_model(
            features, str(tmp_path), [(1, 4), (1, 8)], network=TRAINING_CONFIG
        ).count()
        == 2
    )
    assert_single_task_wave(passes, cores)


def test_config_comparison_runs_one_task_wave_per_pass(features, passes, cores):
    configs = [
        TRAINING_CONFIG,
        replace(TRAINING_CONFIG, name=DEEP.name, layers=DEEP.layers),
    ]
    assert (
        learn.compare_training_configs(learn.Experiment.of(features), configs).count()
        == 3
    )
    assert_single_task_wave(passes, cores)


def test_train_from_csv_runs_one_task_wave_per_pass(
    spark, features, passes, cores, tmp_path
):
    write_csv(features.select(schemas.FEATURES.names), f"{tmp_path}/features")
    report_df = learn.train_from_csv(
        spark, f"{tmp_path}/features", str(tmp_path), TRAINING_CONFIG, epochs=1
    )
    assert report_df.filter("error IS NOT NULL").count() == 3
    assert_single_task_wave(passes, cores)


def test_resumed_training_runs_one_task_wave_per_pass(
    features, passes, cores, tmp_path
):
    epochs = learn.compare_resumed_training(
        lambda: learn.Experiment.of(features), TRAINING_CONFIG, str(tmp_path), 1
    ).collect()
    assert [row.after_restart for row in epochs] == [False, True]
    assert all(row.val_loss == row.resumed_val_loss for row in epochs)
    assert_single_task_wave(passes, cores)


def test_record_history_runs_one_task_wave_per_pass(features, passes, cores, tmp_path):
    best = (
        learn.record_history(
            learn.Experiment.of(features), TRAINING_CONFIG, str(tmp_path)
        )
        .filter("best")
        .first()
    )
    assert best.kept_val_loss == pytest.approx(best.val_loss, rel=1e-8)
    assert_single_task_wave(passes, cores)


def test_fit_and_save_runs_one_task_wave_per_pass(features, passes, cores, tmp_path):
    assert (
        learn.fit_and_save(
            learn.Experiment.of(features), TRAINING_CONFIG, str(tmp_path)
        ).count()
        == 1
    )
    assert_single_task_wave(passes, cores)


def test_refit_runs_one_task_wave_per_pass(features, passes, cores, monkeypatch):
    network = Network.initial(("season", "episode"), SMALL.layers, seed=0)
    single_shard_fit = training.refit(features, network, epochs=1)
    passes.clear()
    monkeypatch.setattr(training, "SHARD_ROWS", TRAINING_CONFIG.shard_rows)
    np.testing.assert_allclose(
        training.refit(features, network, epochs=1).errors, single_shard_fit.errors
    )
    assert_single_task_wave(passes, cores)


def test_training_from_listing_runs_one_task_wave_per_pass(
    spark, passes, cores, tmp_path, monkeypatch
):
    # Synthetic listing data.
    lines = [
        f'"Show {n % 4}" (199{n % 4}) {{Part (#1.{n})}}\t{2000 + n % 7}'
        for n in range(50 * cores)
    ]
    write_input(tmp_path, "listing_files", [(1, "a", "\n".join(lines).encode())])
    monkeypatch.setattr(
        end_to_end,
        "train_from_csv",
        partial(learn.train_from_csv, network=TRAINING_CONFIG, epochs=1),
    )
    assert listing.listing_to_model(spark, str(tmp_path)).first().episode_count == len(
        lines
    )
    assert_single_task_wave(passes, cores)


def test_training_runs_one_task_wave_regardless_of_shuffle_partitions(
    features, passes, cores, settings, tmp_path
):
    settings("spark.sql.shuffle.partitions", str(4 * cores))
    predictions_df = learn.train_age_model(features, str(tmp_path), TRAINING_CONFIG)
    assert predictions_df.filter("prediction IS NOT NULL").count() == features.count()
    assert_single_task_wave(passes, cores)


def test_training_runs_one_task_wave_regardless_of_shuffle_partitions(
    features, passes, cores, settings, tmp_path
):
    settings("spark.sql.shuffle.partitions", str(4 * cores))
    predictions_df = learn.train_age_model(features, str(tmp_path), TRAINING_CONFIG)
    assert predictions_df.filter("prediction IS NOT NULL").count() == features.count()
    assert_single_task_wave(passes, cores)


def test_batched_shard_training_matches_sequential_training(features, monkeypatch):
    experiment = learn.Experiment.of(features)
    config = replace(TRAINING_CONFIG, layers=DEEP.layers, batch_size=4)
    shard_batch_sizes = []
    original_total = Shards.total

    def recording_total(shards, measure):
        if isinstance(measure, sharding.MultiShardMeasure):
            shard_batch_sizes.append(measure.count)
        return original_total(shards, measure)

    monkeypatch.setattr(Shards, "total", recording_total)
    batched = experiment.fit(config)
    monkeypatch.setattr(training, "SHARDS_IN_STEP", 1)
    sequential = experiment.fit(config)
    assert shard_batch_sizes[0] > shard_batch_sizes[-1] == 1
    assert batched.history == sequential.history and np.array_equal(
        batched.optimizer.pack(), sequential.optimizer.pack()
    )


@pytest.mark.parametrize("chosen", [None, "1000"])
def test_resumed_training_uses_small_arrow_batches_unless_configured(
    spark, features, settings, tmp_path, chosen
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings(config_key, "1000")
    if not chosen:
        spark.conf.unset(config_key)
    epochs = learn.compare_resumed_training(
        lambda: learn.Experiment.of(features), TRAINING_CONFIG, str(tmp_path), 1
    ).collect()
    assert [row.val_loss == row.resumed_val_loss for row in epochs] == [True, True]
    assert spark.conf.get(config_key) == (chosen or str(4 << 20))


def test_shard_rows_are_zero_copy_and_read_only(spark):
    def inspect_shard(shard, train, val):
        is_copy = isinstance(train.base.base, bytes)
        return {
            "copied": is_copy,
            "writable": train.flags.writeable,
            "labels": train.sum(),
            "held": len(val),
        }

    with Shards(
        spark.range(900).selectExpr("id AS episode_id", "double(id) AS movie_age"),
        [],
        900,
        30,
    ) as shards:
        assert shards.total(inspect_shard) == {
            "copied": 0,
            "writable": 0,
            "labels": sum(range(900)),
            "held": 0,
        }


def test_refit_skips_gradient_after_final_step(features, monkeypatch):
    network = Network.initial(("season", "episode"), SMALL.layers, seed=0)
    pass_sums = []
    original_total = Shards.total
    longer_fit = training.refit(features, network, epochs=3)

    def recording_total(shards, measure):
        pass_sums.append(original_total(shards, measure))
        return pass_sums[-1]

    monkeypatch.setattr(Shards, "total", recording_total)
    assert training.refit(features, network, epochs=2).errors == longer_fit.errors[:3]
    assert ["gradient" in sums for sums in pass_sums] == [True, True, False]


def test_listing_training_summary_is_independent_of_shard_batch_size(
    spark, cores, tmp_path, monkeypatch
):
    # Synthetic listing data.
    lines = [
        f'"Show {n % 4}" (199{n % 4}) {{Part (#1.{n})}}\t{2000 + n % 7}'
        for n in range(50 * cores)
    ]
    write_input(tmp_path, "listing_files", [(1, "a", "\n".join(lines).encode())])
    config = replace(TRAINING_CONFIG, layers=DEEP.layers)
    monkeypatch.setattr(
        end_to_end,
        "train_from_csv",
        partial(learn.train_from_csv, network=config, epochs=1, batch_size=4),
    )
    [batched] = listing.listing_to_model(spark, str(tmp_path)).collect()
    assert config.shards_in_step > 1 and batched.mse > 0
    monkeypatch.setattr(training, "SHARDS_IN_STEP", 1)
    [sequential] = listing.listing_to_model(spark, str(tmp_path)).collect()
    assert tuple(sequential) == pytest.approx(tuple(batched), rel=1e-12)
