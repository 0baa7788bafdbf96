"""Tests for distributed training: holdout accuracy, reproducibility, early stopping and checkpoint recovery."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelmill.learning import shards as sharding
from reelmill.learning import training
from reelmill.learning.inputs import ID_COLUMNS, assemble_features_and_label
from reelmill.learning.shards import Shards
from reelmill.learning.training import DEEP, SMALL, fit, training_set
from reelmill.plans import learn, profile, tune
from reelmill.queries import learning, profiles
from reelmill.sources.csv_files import write_csv
from reelmill.sources.inputs import read_feature_rows
from reelmill.sources.models import load_network, read_models
from tests import brute_force
from tests.brute_force import split_sizes
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    read_input_rows,
    collect_tuples,
)

SMALL_INPUT_COLUMNS = [
    "release_year_episode",
    "episode_number",
    "release_year_movie",
    "season",
    "episode",
    "title_freq_enc",
    "episode_title_freq_enc",
]


@pytest.fixture(scope="module")
def complete_rows(small_tables):
    rows = [
        row
        for row in read_input_rows(small_tables, "feature_rows")
        if None not in row.values()
    ]
    assert len(rows) >= 5_000
    return rows


@pytest.fixture(scope="module")
def variance(complete_rows):
    return np.var([row["movie_age"] for row in complete_rows])


def test_train_age_model_beats_mean_baseline_and_saved_model_reproduces_predictions(
    spark, small_tables, tmp_path, complete_rows
):
    features_df = read_feature_rows(spark, small_tables)
    result_df = learn.train_age_model(features_df, str(tmp_path))
    dropped_count = dict(read_csv_rows(tmp_path / "findings")[1])[
        "rows_left_out_for_nulls"
    ]
    assert int(dropped_count) == features_df.count() - len(complete_rows)
    assert Counter(row.split for row in result_df.collect()) == split_sizes(
        len(complete_rows)
    )

    test_rows = sorted(collect_tuples(result_df.filter("split = 'test'")))
    labels, predictions = np.array([row[2:] for row in test_rows]).T
    metrics = spark.read.parquet(f"{tmp_path}/metrics").first()
    assert metrics.mse == pytest.approx(np.mean((predictions - labels) ** 2))
    assert metrics.mse < labels.var() / 4

    [model] = spark.read.parquet(f"{tmp_path}/model").toArrow().to_pylist()
    expected = zip(complete_rows, brute_force.predict_rows(model, complete_rows))
    assert_rows_equal(
        result_df.drop("split"),
        [(row["episode_id"], row["movie_age"], value) for row, value in expected],
        1e-6,
    )
    assert [
        int(record[1]) for record in read_csv_rows(tmp_path / "test_sample")[1]
    ] == [row[0] for row in test_rows[:10]]
    assert [
        len(read_csv_rows(tmp_path / name)[1])
        for name in ("label_profile", "label_by_split")
    ] == [2, 3]
    assert read_csv_rows(tmp_path / "history")[0] == {
        ("epoch", "loss", "mae", "val_loss", "val_mae", "best")
    }


def test_profiles_from_label_counts_match_row_level_profiles(spark, odd_tables):
    features_df = read_feature_rows(spark, odd_tables)
    features_df = features_df.withColumn(
        "season", F.expr("if(episode_id % 7 = 0, double('NaN'), season)")
    )
    experiment = learn.Experiment.of(features_df)
    counts_df = profile.count_labels(features_df, experiment.split)
    split_counts_df = counts_df.filter("split IS NOT NULL")
    split_rows_df = experiment.rows.withColumn("split", experiment.split.column)
    assert (
        counts_df.agg(F.sum("rows")).first()[0]
        == features_df.count()
        > split_rows_df.count()
    )
    assert_rows_equal(
        profile.label_profile(split_counts_df, "rows"),
        profile.label_profile(split_rows_df),
    )
    assert_rows_equal(
        profile.label_by_split(split_counts_df, "rows"),
        profile.label_by_split(split_rows_df),
    )


def test_train_age_model_handles_edge_case_rows(spark, odd_tables):
    non_null_rows = [
        row
        for row in read_input_rows(odd_tables, "feature_rows")
        if None not in row.values()
    ]
    result_df = learning.train_age_model(spark, odd_tables)
    assert_rows_equal(
        result_df.select("episode_id", "movie_age"),
        [(row["episode_id"], row["movie_age"]) for row in non_null_rows],
    )
    assert np.isfinite([row.prediction for row in result_df.collect()]).all()


def test_training_history(spark, small_tables, variance):
    history = sorted(learning.training_history(spark, small_tables).collect())
    best = min(history, key=lambda epoch: epoch.val_loss)
    assert [epoch.epoch for epoch in history] == list(
        range(1, min(best.epoch + 5, 25) + 1)
    )
    assert [epoch for epoch in history if epoch.best] == [best]
    assert all(
        epoch.mae**2 <= epoch.loss and epoch.val_mae**2 <= epoch.val_loss
        for epoch in history
    )
    assert best.kept_val_loss == pytest.approx(best.val_loss, rel=1e-8)
    assert best.val_loss < variance / 4


def test_train_small_regressor(spark, small_tables, complete_rows):
    labels, predictions = np.array(
        collect_tuples(
            learning.train_small_regressor(spark, small_tables).drop("episode_id")
        )
    ).T
    assert len(labels) == split_sizes(len(complete_rows))["test"]
    assert np.mean((predictions - labels) ** 2) < labels.var() / 4


def test_compare_networks(spark, small_tables, complete_rows):
    candidates = (
        learning.compare_networks(spark, small_tables)
        .orderBy("parameter_count")
        .collect()
    )
    baseline, small, deep = candidates
    assert [row[:2] for row in candidates] == [
        ("mean", 1),
        ("small", 577),
        ("deep", 44_801),
    ]
    assert {row[2:5] for row in candidates} == {
        tuple(split_sizes(len(complete_rows)).values())
    }
    assert max(small.test_mse, deep.test_mse) < baseline.test_mse / 4
    assert [row for row in candidates if row.chosen] == [
        min(candidates, key=lambda row: row.val_mse)
    ]

    experiment = learn.Experiment.of(read_feature_rows(spark, small_tables))
    y_train, y_test = (
        np.array(collect_tuples(experiment.rows_in(split).select("movie_age")))
        for split in ("train", "test")
    )
    assert baseline.test_mse == pytest.approx(np.mean((y_test - y_train.mean()) ** 2))


def test_resume_training(spark, small_tables, variance):
    epochs = sorted(learning.resume_training(spark, small_tables).collect())
    assert all(
        row.val_loss == row.resumed_val_loss and row.after_restart == (row.epoch > 3)
        for row in epochs
    )
    assert min(row.val_loss for row in epochs) < variance / 4


def test_save_model_returns_weights_for_unscaled_inputs(
    spark, small_tables, complete_rows, variance
):
    weights = sorted(collect_tuples(learning.save_model(spark, small_tables)))
    assert len({row[:4] for row in weights}) == len(weights) == 577

    def get_tensor(layer, name, shape):
        tensor_rows = [row for row in weights if row[:2] == (layer, name)]
        assert [row[2:4] for row in tensor_rows] == list(np.ndindex(shape))
        return np.array([row[4] for row in tensor_rows]).reshape(shape)

    x = np.array(
        [brute_force.input_vector(row, SMALL_INPUT_COLUMNS) for row in complete_rows]
    )
    hidden = np.maximum(
        x @ get_tensor(1, "kernel", (7, 64)) + get_tensor(1, "bias", (1, 64)), 0
    )
    predictions = (
        hidden @ get_tensor(2, "kernel", (64, 1)) + get_tensor(2, "bias", (1, 1))
    )[:, 0]
    assert (
        np.mean((predictions - [row["movie_age"] for row in complete_rows]) ** 2)
        < variance / 4
    )


def test_model_is_independent_of_partitioning_and_test_rows(
    spark, small_tables, settings
):
    config = replace(DEEP, max_epochs=2)
    experiment = learn.Experiment.of(read_feature_rows(spark, small_tables))
    original_run = experiment.fit(config)

    settings("spark.sql.shuffle.partitions", "3")
    is_test_row = experiment.split.column == "test"
    perturbed_columns = {
        name: F.when(is_test_row, 1e6).otherwise(F.col(name))
        for name in ("movie_age", "season")
    }
    perturbed_run = learn.Experiment.of(
        experiment.rows.withColumns(perturbed_columns).repartition(5)
    ).fit(config)

    assert original_run.history == perturbed_run.history
    assert np.array_equal(original_run.best.values, perturbed_run.best.values)


def test_early_stopping_keeps_best_model_after_five_epochs_without_improvement(
    spark, tiny_tables, tmp_path, monkeypatch
):
    val_errors = iter([5, 3, 4, 3, 4, 4, 4, 1])
    validated_models = []
    trained_epochs = []
    original_pass = training._pass

    def mock_pass(dataset, run, train_epoch, validate=None):
        sums = original_pass(dataset, run, train_epoch, validate)
        trained_epochs.append(train_epoch)
        if validate:
            validated_models.append(validate)
            sums["validation_errors"][0] = next(val_errors)
        return sums

    monkeypatch.setattr(training, "_pass", mock_pass)
    experiment = learn.Experiment.of(read_feature_rows(spark, tiny_tables), ID_COLUMNS)
    assert len(experiment.fit(SMALL, str(tmp_path), stop_after=4).history) == 4
    run = experiment.fit(SMALL, str(tmp_path))

    assert (run.resumed_after, len(run.history), run.best_epoch) == (4, 7, 2)
    assert np.array_equal(run.best.values, validated_models[1].values)
    assert list(filter(None, trained_epochs)) == [1, 2, 3, 4, 5, 6, 7]


def test_fit_handles_three_rows_with_all_zero_labels(spark, tiny_tables):
    features_df = (
        read_feature_rows(spark, tiny_tables).dropna().orderBy("episode_id").limit(3)
    )
    run = learn.Experiment.of(features_df.withColumn("movie_age", F.lit(0.0))).fit(DEEP)
    assert np.isfinite(run.best.values).all()
    assert (run.best_epoch, len(run.history)) == (1, 6)


def test_checkpoint_is_ignored_when_training_data_changes(spark, tiny_tables, tmp_path):
    features_df = read_feature_rows(spark, tiny_tables)
    config = replace(SMALL, max_epochs=1)
    learn.Experiment.of(features_df).fit(config, str(tmp_path))
    assert (
        learn.Experiment.of(features_df).fit(config, str(tmp_path)).resumed_after == 1
    )
    modified_df = features_df.withColumn("movie_age", F.col("movie_age") + 1)
    assert (
        learn.Experiment.of(modified_df).fit(config, str(tmp_path)).resumed_after == 0
    )


def test_fit_is_reproducible_after_shard_cache_eviction(spark, small_tables):
    experiment = learn.Experiment.of(read_feature_rows(spark, small_tables))
    config = replace(SMALL, max_epochs=2)
    with training_set(experiment.rows, experiment.inputs, experiment.split) as dataset:
        cached_run = fit(dataset, config)
        spark.catalog.clearCache()
        assert fit(dataset, config).history == cached_run.history


def test_shard_aggregation_includes_each_row_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FAN_IN", 3)
    df = spark.range(1000).selectExpr("id AS episode_id", "double(id) AS movie_age")
    with Shards(df, [], 1000, 25, F.expr("episode_id < 100")) as shards:
        sums = shards.total(
            lambda shard, train, holdout: {
                "labels": np.array([train.sum(), holdout.sum(), 1])
            }
        )
    assert sums["labels"].tolist() == [sum(range(100, 1000)), sum(range(100)), 40]


def test_task_count_scales_with_rows_and_does_not_affect_sums(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FAN_IN", 2)

    def get_task_count_and_sum(num_rows, parallelism):
        monkeypatch.setattr(sharding, "task_count", lambda spark: parallelism)
        with Shards(
            spark.range(num_rows).selectExpr(
                "id AS episode_id", "sin(id) AS movie_age"
            ),
            [],
            num_rows,
            50,
        ) as shards:
            return (
                shards.tasks,
                shards.total(lambda shard, train, holdout: {"sum": train.sum()})["sum"],
            )

    low_parallelism = get_task_count_and_sum(1_000, 1)
    high_parallelism = get_task_count_and_sum(1_000, 99)
    larger_input = get_task_count_and_sum(3_000, 1)
    assert (low_parallelism[0], high_parallelism[0], larger_input[0]) == (5, 20, 15)
    assert low_parallelism[1] == high_parallelism[1]


def test_loss_is_stable_when_row_count_just_exceeds_shard_size(spark, small_tables):
    experiment = learn.Experiment.of(read_feature_rows(spark, small_tables))
    train_size = experiment.split.sizes["train"]
    one_shard_run, two_shard_run = (
        experiment.fit(replace(DEEP, max_epochs=10, shard_rows=n))
        for n in (train_size, train_size - 20)
    )
    assert two_shard_run.history[-1].loss == pytest.approx(
        one_shard_run.history[-1].loss, rel=0.2
    )


def test_train_from_csv_applies_options_and_report_matches_profiles(
    spark, tiny_tables, tmp_path
):
    write_csv(
        read_feature_rows(spark, tiny_tables),
        f"{tmp_path}/features",
        keep_empty_text=True,
    )

    def run_training(**options):
        report_df = learn.train_from_csv(
            spark,
            f"{tmp_path}/features",
            str(tmp_path),
            test_share=0.5,
            epochs=2,
            **options,
        )
        test_rows = (
            spark.read.parquet(f"{tmp_path}/predictions")
            .filter("split = 'test'")
            .collect()
        )
        return report_df, {
            row.episode_id: row.prediction - row.movie_age for row in test_rows
        }

    def get_section(name, *columns):
        return report_df.filter(F.col("section") == name).select("position", *columns)

    (_, reseeded_errors), (_, large_batch_errors), (report_df, errors) = (
        run_training(seed=1),
        run_training(batch_size=64),
        run_training(),
    )
    assert len(errors) == -(
        -read_feature_rows(spark, tiny_tables).dropna().count() // 2
    )
    assert (
        reseeded_errors.keys() != errors.keys() == large_batch_errors.keys()
        and errors != large_batch_errors
    )
    assert len(read_csv_rows(tmp_path / "history")[1]) == 2

    mse = np.mean(np.square(list(errors.values())))
    mae = np.mean(np.abs(list(errors.values())))
    assert_rows_equal(
        get_section("test_errors", "error"), [(1, mse), (2, mae), (3, mse**0.5)]
    )
    histogram_df, density_df = (
        query(spark, tiny_tables)
        for query in (profiles.age_histogram, profiles.age_density)
    )
    histogram_df = histogram_df.filter("scope = 'all'").selectExpr(
        "bin", "lower_edge", "double(row_count)"
    )
    assert_rows_equal(get_section("histogram", "age", "value"), histogram_df)
    assert_rows_equal(
        get_section("density", "age", "value"),
        density_df.filter("scope = 'all'").drop("scope"),
    )
    sample_df = get_section(
        "positive_sample",
        "episode_id",
        "release_year_movie",
        "release_year_episode",
        "age",
    )
    assert_rows_equal(sample_df, profiles.positive_age_sample(spark, tiny_tables))
    for name in ("train_labels", "test_labels"):
        assert {
            episode_id in errors
            for _, episode_id in collect_tuples(get_section(name, "first_episode_id"))
        } == {name == "test_labels"}


def test_tune_age_model(spark, small_tables, complete_rows):
    baseline, fewer_epochs, larger_batch = candidates = learning.tune_age_model(
        spark, small_tables
    ).collect()
    assert [row[:2] for row in candidates] == [(25, 32), (10, 32), (25, 128)]
    assert {(row.test_rows, sum(row[2:5])) for row in candidates} == {
        (-(-len(complete_rows) // 4), len(complete_rows))
    }
    assert all(
        row.epochs_run == min(row.best_epoch + 5, row.max_epochs) for row in candidates
    )
    assert larger_batch.val_mse != baseline.val_mse <= fewer_epochs.val_mse
    [chosen] = [row for row in candidates if row.chosen]
    assert (
        chosen == min(candidates, key=lambda row: row.val_mse)
        and chosen.test_mse < chosen.test_variance / 4
    )


def test_saved_tuned_model_matches_direct_fit_with_best_hyperparameters(
    spark, tiny_tables, tmp_path
):
    features_df = read_feature_rows(spark, tiny_tables)
    assert tune.tune_age_model(features_df.limit(2), str(tmp_path), [(1, 16)]).isEmpty()
    assert [
        row.chosen
        for row in tune.tune_age_model(
            features_df, str(tmp_path), [(1, 16), (3, 16)]
        ).collect()
    ] == [0, 1]
    direct_run = learn.Experiment.of(features_df).fit(
        replace(DEEP, max_epochs=3, batch_size=16)
    )
    assert np.array_equal(
        load_network(read_models(spark, f"{tmp_path}/model"), "deep").values,
        direct_run.best.values,
    )
    assert read_csv_rows(tmp_path / "settings")[1][0][:4] == ("3", "16", "0.2", "42")


def test_raises_on_missing_file_missing_label_or_too_few_rows(
    spark, tiny_tables, tmp_path
):
    features_df = read_feature_rows(spark, tiny_tables)
    with pytest.raises(AnalysisException):
        learn.train_from_csv(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
    write_csv(features_df.drop("movie_age"), f"{tmp_path}/unlabelled")
    with pytest.raises(KeyError, match="movie_age"):
        learn.train_from_csv(spark, f"{tmp_path}/unlabelled", f"{tmp_path}/out")
    with pytest.raises(KeyError, match="movie_age"):
        assemble_features_and_label(features_df.drop("movie_age"))
    with pytest.raises(ValueError, match="too few"):
        learn.Experiment.of(features_df.limit(2)).fit(SMALL)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_label_statistics_are_computed_per_split(spark, request, tables):
    tables = request.getfixturevalue(tables)
    rows = read_input_rows(tables, "feature_rows")
    split_by_id = dict(collect_tuples(learning.train_val_test_split(spark, tables)))
    expected = [
        (
            split,
            size,
            *brute_force.summary_stats(
                [
                    row["movie_age"]
                    for row in rows
                    if split_by_id[row["episode_id"]] == split
                ]
            ),
        )
        for split, size in split_sizes(len(rows)).items()
    ]
    assert_rows_equal(profiles.target_by_split(spark, tables), expected)

    first_ids_by_split = {split: {} for split in split_sizes(0)}
    for row in sorted(rows, key=lambda row: row["episode_id"]):
        first_ids_by_split[split_by_id[row["episode_id"]]].setdefault(
            row["movie_age"], row["episode_id"]
        )
    expected = [
        (split, position, *age_and_id, len(first_id_by_age) > 10)
        for split, first_id_by_age in first_ids_by_split.items()
        for position, age_and_id in zip(range(1, 11), first_id_by_age.items())
    ]
    assert_rows_equal(profiles.distinct_ages_by_split(spark, tables), expected)
