"""The arithmetic inside a task."""

import numpy as np
import pytest

from reelmill.learning import network as arithmetic
from reelmill.learning.network import Adam, Layer, Network
from reelmill.learning.training import DEEP, SMALL

LAYERS = (
    Layer("dense", 5, "relu"),
    Layer("batch_norm"),
    Layer("dropout", rate=0.3),
    Layer("dense", 4, "relu"),
    Layer("dense", 1, "linear"),
)


@pytest.fixture
def example():
    random = np.random.default_rng(0)
    network = Network.initial(("a", "b", "c"), LAYERS, seed=1)
    network.values[:] += random.uniform(0, 0.3, network.values.size)
    return network, random.normal(size=(40, 3)), random.normal(size=40)


@pytest.mark.parametrize(
    ("recipe", "inputs", "size"),
    [(DEEP, 9, 45_313), (DEEP, 7, 44_801), (SMALL, 10, 769), (SMALL, 7, 577)],
)
def test_parameter_counts(recipe, inputs, size):
    assert Network.initial(("x",) * inputs, recipe.layers, seed=0).values.size == size


@pytest.mark.parametrize("training", [False, True])
def test_gradients_match_finite_differences(example, training):
    network, x, y = example

    def evaluate(values):
        return network.with_values(values.copy()).gradient(
            x, y, np.random.default_rng(2) if training else None
        )

    def loss(values):
        return np.square(evaluate(values)[1]).sum()

    nudges = np.eye(network.values.size) * 1e-6
    slopes = [
        (loss(network.values + nudge) - loss(network.values - nudge)) / 2e-6
        for nudge in nudges
    ]
    expected = network.with_values(np.array(slopes))
    for name in ("moving_mean", "moving_variance"):
        expected.tensors()[1][name][:] = 0
    np.testing.assert_allclose(evaluate(network.values)[0], expected.values, atol=1e-5)


def test_training_moves_the_stored_normalisation_towards_the_batch(example):
    network, x, y = example
    dense, norm = network.tensors()[:2]
    hidden = np.maximum(x @ dense["kernel"] + dense["bias"], 0)
    optimizer = Adam.start(network)
    optimizer.run_batches(x, y, len(x), 0.001, np.random.default_rng(0))
    moved = optimizer.network.tensors()[1]
    np.testing.assert_allclose(
        moved["moving_mean"], 0.99 * norm["moving_mean"] + 0.01 * hidden.mean(0)
    )
    np.testing.assert_allclose(
        moved["moving_variance"], 0.99 * norm["moving_variance"] + 0.01 * hidden.var(0)
    )


def test_a_last_batch_of_one_row_is_a_step_too(example):
    network, x, y = example
    optimizer = Adam.start(network)
    errors = optimizer.run_batches(x[:33], y[:33], 32, 0.001, np.random.default_rng(0))
    assert (optimizer.steps, len(errors)) == (2, 33)
    assert np.isfinite(optimizer.pack()).all()


def test_folding_the_input_scaling_changes_no_prediction(example):
    network, x, _ = example
    mean = np.array([2e10, 0.01, -3])
    deviation = np.array([2e4, 0.03, 1])
    folded = network.for_raw_inputs(mean, deviation)
    np.testing.assert_allclose(
        folded.predict(x * deviation + mean), network.predict(x), atol=1e-8
    )


@pytest.mark.parametrize(
    "settings",
    [{"kind": "convolution"}, {"kind": "dense", "units": 1, "activation": "tanh"}],
)
def test_unknown_layers_are_refused(settings):
    with pytest.raises(ValueError):
        Layer(**settings)


@pytest.mark.parametrize("first", [Layer("dropout", rate=0.5), Layer("batch_norm")])
def test_working_in_place_spares_the_given_rows_and_earlier_slices(first):
    network = Network.initial(("a", "b", "c"), (first, *LAYERS), seed=1)
    random = np.random.default_rng(0)
    x = random.normal(size=(300, 3))
    y = random.normal(size=300)
    x.flags.writeable = y.flags.writeable = False
    network.gradient(x, y, random)
    gradients, errors = zip(
        *(network.gradient(x[[row]], y[[row]]) for row in range(len(x)))
    )
    np.testing.assert_allclose(network.gradient(x, y)[0], sum(gradients), atol=1e-9)
    np.testing.assert_allclose(
        network.predict(x) - y, np.concatenate(errors), atol=1e-12
    )


def test_a_state_is_unpacked_onto_cache_lines_without_changing_it():
    network = Network.initial(("a",) * 7, DEEP.layers, seed=0)
    start = Adam.start(network.with_values(network.values.astype(np.float32)))
    packed = start.pack()
    state = start.unpack(packed)
    assert np.array_equal(state.pack(), packed)
    for part in (state.network.values, state.first, state.second):
        assert part.ctypes.data % 64 == 0 and not np.shares_memory(part, packed)


@pytest.mark.parametrize("earlier_draws", [0, 1])
@pytest.mark.parametrize("rate", [0.0, 0.2, 0.3])
def test_dropout_drops_what_float_draws_would_without_making_them(rate, earlier_draws):
    class WithoutFloats(np.random.Generator):
        random = None

    plain = np.random.default_rng(5)
    counted = np.random.default_rng(5)
    for each in (plain, counted):
        each.random(earlier_draws, np.float32)
    x = np.ones((1001, 67))
    network = Network.initial(
        ("a",) * 67, (Layer("dropout", rate=rate), Layer("dense", 1, "linear")), seed=0
    )
    _, outputs = network.gradient(
        x, np.zeros(len(x)), WithoutFloats(counted.bit_generator)
    )
    kept = plain.random(x.shape, np.float32) >= np.float32(rate)
    np.testing.assert_allclose(
        outputs, kept @ network.tensors()[1]["kernel"][:, 0] / (1 - rate), atol=1e-12
    )


@pytest.mark.parametrize("rows", [30, 32, 33, 60, 62])
def test_products_taken_in_halves_give_the_gradients_of_single_rows(rows):
    network = Network.initial(("a",) * 7, DEEP.layers, seed=0)
    random = np.random.default_rng(0)
    x = random.normal(size=(rows, 7))
    y = random.normal(size=rows)
    singly = sum(network.gradient(x[[row]], y[[row]])[0] for row in range(rows))
    np.testing.assert_allclose(network.gradient(x, y)[0], singly, atol=1e-9)


@pytest.mark.parametrize("layers", [DEEP.layers, SMALL.layers, LAYERS])
@pytest.mark.parametrize("batch_size", [1, 32, 128])
def test_copies_trained_in_step_end_as_each_would_alone(layers, batch_size):
    network, random = Network.initial(
        ("a",) * 7, layers, seed=0
    ), np.random.default_rng(0)
    start = Adam.start(network.with_values(network.values.astype(np.float32)))
    tables = [
        random.normal(size=(rows, 8)).astype(np.float32)
        for rows in (70, 0, 400, 64, 3, 95, 400, 33)
    ]

    def blocks():
        return [
            (table[:, 1:], table[:, 0], np.random.default_rng(seed))
            for seed, table in enumerate(tables)
        ]

    for (x, y, random), (trained, errors) in zip(
        blocks(), start.run_copies(blocks(), batch_size, 0.01), strict=True
    ):
        alone = start.unpack(start.pack())
        assert np.array_equal(errors, alone.run_batches(x, y, batch_size, 0.01, random))
        assert np.array_equal(trained.pack(), alone.pack())
        assert trained.steps == -(-len(x) // batch_size)


@pytest.mark.parametrize(
    ("layers", "norms_left"),
    [
        (DEEP.layers, 0),
        (SMALL.layers, 0),
        ((Layer("batch_norm"), *LAYERS, Layer("batch_norm")), 2),
    ],
)
def test_a_network_for_scoring_predicts_alike_without_inner_normalisation(
    layers, norms_left
):
    network = Network.initial(("a",) * 7, layers, seed=0)
    random = np.random.default_rng(0)
    network.values[:] += random.uniform(0, 0.3, network.values.size)
    before = network.values.copy()
    x = random.normal(size=(300, 7))
    folded = network.for_scoring()
    assert [layer.kind for layer in folded.layers if layer.kind != "dense"] == [
        "batch_norm"
    ] * norms_left
    assert np.array_equal(network.values, before)
    np.testing.assert_allclose(folded.predict(x), network.predict(x), rtol=1e-12)


def test_steps_taken_in_pieces_equal_those_taken_whole(example, monkeypatch):
    network, x, y = example

    def states():
        blocks = [
            (x[:rows], y[:rows], np.random.default_rng(rows)) for rows in (40, 27, 33)
        ]
        return [
            trained.pack()
            for trained, _ in Adam.start(network).run_copies(blocks, 8, 0.01)
        ]

    whole = states()
    monkeypatch.setattr(arithmetic, "PIECE_VALUES", 7)
    assert np.array_equal(states(), whole)
