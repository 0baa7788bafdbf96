"""Test stored model scoring against a row-by-row NumPy reference implementation."""

import numpy as np
import pytest

from reelmill import schemas
from reelmill.plans import apply
from reelmill.queries import learning, preparation_sql, streams
from reelmill.sources.inputs import read_feature_rows, read_input
from reelmill.sources.models import (
    load_network,
    read_models,
    explode_weights,
    write_model,
)
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    read_input_rows,
    run_duckdb,
)


@pytest.fixture(params=["tiny_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def stored_models(tables):
    return {
        model["model_name"]: model for model in read_input_rows(tables, "stored_models")
    }


def score_feature_rows(tables, model_name):
    """Return (feature row, prediction) pairs for the given model, sorted by episode ID."""
    rows = sorted(
        read_input_rows(tables, "feature_rows"), key=lambda row: row["episode_id"]
    )
    return list(
        zip(rows, brute_force.predict_rows(stored_models(tables)[model_name], rows))
    )


def get_labels_and_errors(scored_rows):
    labels = np.array(
        [row["movie_age"] for row, pred in scored_rows if pred is not None]
    )
    return (
        labels,
        np.array([pred for _, pred in scored_rows if pred is not None]) - labels,
    )


def test_score_stored_models(spark, tables):
    expected = [
        (name, row["episode_id"], pred)
        for name in stored_models(tables)
        for row, pred in score_feature_rows(tables, name)
    ]
    assert_rows_equal(learning.score_stored_models(spark, tables), expected)


def test_stream_score(spark, tables):
    expected = [
        (
            row["episode_id"],
            row["movie_age"],
            pred,
            None if pred is None else abs(pred - row["movie_age"]),
        )
        for row, pred in score_feature_rows(tables, "deep")
    ]
    assert_rows_equal(streams.stream_score(spark, tables), expected)


def test_regression_metrics(spark, tables):
    expected = []
    for name in stored_models(tables):
        scored_rows = score_feature_rows(tables, name)
        labels, errors = get_labels_and_errors(scored_rows)
        mse = np.mean(errors**2) if len(errors) else None
        metrics = (
            (mse, np.mean(abs(errors)), mse**0.5, labels.var())
            if len(errors)
            else [None] * 4
        )
        expected.append((name, len(errors), len(scored_rows) - len(errors), *metrics))
    assert_rows_equal(learning.regression_metrics(spark, tables), expected)


def test_all_models_are_evaluated_in_single_python_udf_pass(spark, tiny_tables):
    assert (
        get_executed_plan(learning.regression_metrics(spark, tiny_tables)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_prediction_sample(spark, tables):
    expected = []
    for name in stored_models(tables):
        scored_rows = score_feature_rows(tables, name)
        predictions = [
            (row["episode_id"], pred, row["movie_age"])
            for row, pred in scored_rows
            if pred is not None
        ]
        expected += [
            (name, position, *row) for position, row in enumerate(predictions[:10], 1)
        ]
    assert_rows_equal(learning.prediction_sample(spark, tables), expected)


def test_errors_by_movie(spark, tables):
    scored_rows = [
        pair for pair in score_feature_rows(tables, "deep") if pair[1] is not None
    ]
    expected = []
    for movie_id in {row["movie_id"] for row, _ in scored_rows}:
        labels, errors = get_labels_and_errors(
            [pair for pair in scored_rows if pair[0]["movie_id"] == movie_id]
        )
        metrics = abs(errors).mean(), np.mean(errors**2) ** 0.5, abs(errors).max()
        expected.append(
            (movie_id, len(labels), labels.mean(), (labels + errors).mean(), *metrics)
        )
    assert_rows_equal(learning.errors_by_movie(spark, tables), expected)


def test_score_catalog(spark, tables):
    features = run_duckdb(tables, preparation_sql.PREPARE_FEATURES).to_pylist()
    titles = {
        row["movie_id"]: row["title"] for row in read_input_rows(tables, "movies")
    }
    expected = [
        (row["episode_id"], titles.get(row["movie_id"]), row["movie_age"], pred)
        for row, pred in zip(
            features, brute_force.predict_rows(stored_models(tables)["deep"], features)
        )
    ]
    assert_rows_equal(learning.score_catalog(spark, tables), expected)


def test_refit_stored_model_matches_reference_adam_updates(spark, tables):
    model = stored_models(tables)["small"]
    rows = [
        row
        for row in read_input_rows(tables, "feature_rows")
        if None not in map(row.get, model["inputs"])
    ]
    x = np.array([brute_force.input_vector(row, model["inputs"]) for row in rows])
    y = np.array([[row["movie_age"]] for row in rows])
    dense_layers = [layer for layer in model["layers"] if layer["kind"] == "dense"]
    params = [
        np.array(layer[name]) for layer in dense_layers for name in ("kernel", "bias")
    ]
    m, v, expected = [0] * 4, [0] * 4, []
    for t in range(1, 27) if rows else ():
        hidden = np.maximum(x @ params[0] + params[1], 0)
        errors = hidden @ params[2] + params[3] - y
        expected.append((t - 1, len(rows), np.mean(errors**2), np.mean(abs(errors))))
        output_grad = 2 * errors / len(rows)
        hidden_grad = output_grad @ params[2].T * (hidden > 0)
        for i, g in enumerate(
            [
                x.T @ hidden_grad,
                hidden_grad.sum(0),
                hidden.T @ output_grad,
                output_grad.sum(0),
            ]
        ):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g**2
            params[i] = params[i] - 0.001 * (m[i] / (1 - 0.9**t)) / (
                (v[i] / (1 - 0.999**t)) ** 0.5 + 1e-7
            )
    assert_rows_equal(learning.refit_stored_model(spark, tables), expected)


def test_refitted_model_is_saved_with_final_weights(spark, tiny_tables, tmp_path):
    features_df = read_feature_rows(spark, tiny_tables)
    history_df = apply.refit_model(
        features_df,
        read_input(spark, tiny_tables, "stored_models"),
        "small",
        str(tmp_path),
    )
    metrics = apply.evaluate_models(
        features_df, read_models(spark, f"{tmp_path}/refitted_model")
    ).first()
    assert metrics.mse == pytest.approx(max(history_df.collect()).mse)


def test_model_round_trip_is_lossless(spark, tiny_tables, tmp_path):
    network = load_network(read_input(spark, tiny_tables, "stored_models"), "deep")
    write_model(spark, str(tmp_path), "deep", network)
    saved_df = read_models(spark, str(tmp_path))
    assert saved_df.toArrow().to_pylist() == [stored_models(tiny_tables)["deep"]]
    assert explode_weights(saved_df).count() == network.values.size
    with pytest.raises(KeyError):
        load_network(saved_df, "small")


def test_load_network_rejects_mismatched_layer_shapes(spark):
    layer = {"kind": "dense", "activation": "linear", "kernel": [[1.0]], "bias": [0.0]}
    with pytest.raises(ValueError, match="kernel"):
        load_network(
            create_df(
                spark, [("broken", ["season", "episode"], [layer])], schemas.MODELS
            ),
            "broken",
        )
