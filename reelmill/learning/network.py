"""NumPy routines that a task runs on a block of rows: prediction, backpropagation and Adam updates.

All parameters of a network are stored in one flat vector, so Spark can serialise, sum and average them as a unit.
Replicas that are trained together have one vector each, and every array then has a leading replica axis.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import repeat

import numpy as np
from pyspark import cloudpickle

# Batch normalisation and Adam hyperparameters.
NORM_MOMENTUM, NORM_EPSILON = 0.99, 0.001
ADAM_BETA1, ADAM_BETA2, ADAM_EPSILON = 0.9, 0.999, 1e-7

NORM_TENSORS = ("gamma", "beta", "moving_mean", "moving_variance")

# Large inputs are multiplied in slices that fit in the CPU cache.
SLICE_ROWS = 128
# Adam updates large vectors in chunks that fit in the CPU cache.
PIECE_VALUES = 32_768
CACHE_LINE_BYTES = 64
# Maximum number of multiplications for which OpenBLAS can multiply two matrices without copying both first.
DIRECT_PRODUCT = 1_000_000
# Additional limit on the number of output elements when only the right operand is transposed.
DIRECT_TRANSPOSED = 1_200
# Random words for dropout are pre-generated for as many whole batches as fit in this limit.
WORDS_AHEAD = 131_072

RandomWordSampler = Callable[[int], np.ndarray]
# Inputs, labels, and the random generator used for shuffling and dropout.
Block = tuple[np.ndarray, np.ndarray, np.random.Generator]


@dataclass(frozen=True)
class Layer:
    """A layer specification: ``dense`` (units, activation), ``batch_norm`` or ``dropout`` (rate)."""

    kind: str
    units: int | None = None
    activation: str | None = None
    rate: float | None = None

    def __post_init__(self):
        if self.kind not in ("dense", "batch_norm", "dropout"):
            raise ValueError(f"unknown layer kind {self.kind!r}")
        if self.kind == "dense" and self.activation not in ("relu", "linear"):
            raise ValueError(f"unknown activation {self.activation!r}")


def _tensor_shapes(
    width: int, layers: tuple[Layer, ...]
) -> list[dict[str, tuple[int, ...]]]:
    shapes = []
    for layer in layers:
        if layer.kind == "dense":
            shapes.append({"kernel": (width, layer.units), "bias": (layer.units,)})
            width = layer.units
        else:
            shapes.append(
                dict.fromkeys(NORM_TENSORS, (width,))
                if layer.kind == "batch_norm"
                else {}
            )
    return shapes


def _allocate_aligned(
    shape: tuple[int, ...], dtype: np.dtype, content: np.ndarray | float | None = None
) -> np.ndarray:
    """Allocate a cache-line-aligned array, so that SIMD loads and stores do not span two cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + CACHE_LINE_BYTES, np.uint8)
    array = np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)
    if content is not None:
        array[:] = content
    return array


@dataclass(frozen=True, eq=False)
class Network:
    """A feed-forward network with named input columns and a single output."""

    inputs: tuple[str, ...]
    layers: tuple[Layer, ...]
    values: np.ndarray

    @classmethod
    def initial(
        cls, inputs: tuple[str, ...], layers: tuple[Layer, ...], seed: int
    ) -> "Network":
        """Create an untrained network with Glorot-uniform kernels, zero biases and identity normalisation."""
        size = sum(
            math.prod(shape)
            for shapes in _tensor_shapes(len(inputs), layers)
            for shape in shapes.values()
        )
        network = cls(inputs, layers, np.zeros(size))
        rng = np.random.default_rng(seed)
        for layer, tensors in zip(layers, network.tensors()):
            if layer.kind == "dense":
                limit = math.sqrt(6 / sum(tensors["kernel"].shape))
                tensors["kernel"][:] = rng.uniform(
                    -limit, limit, tensors["kernel"].shape
                )
            elif layer.kind == "batch_norm":
                tensors["gamma"][:] = tensors["moving_variance"][:] = 1
        return network

    def with_values(self, values: np.ndarray) -> "Network":
        return replace(self, values=values)

    def tensors(self) -> list[dict[str, np.ndarray]]:
        """Return each layer's tensors by name, as writable views of ``values``."""
        views = []
        start = 0
        replica_dims = self.values.shape[:-1]
        for shapes in _tensor_shapes(len(self.inputs), self.layers):
            views.append({})
            for name, shape in shapes.items():
                views[-1][name] = self.values[
                    ..., start : start + math.prod(shape)
                ].reshape(*replica_dims, *shape)
                start += math.prod(shape)
        return views

    def for_raw_inputs(self, mean: np.ndarray, std: np.ndarray) -> "Network":
        """Fold input standardisation into the first layer, which must be dense."""
        folded = self.with_values(self.values.astype(np.float64))
        first_layer = folded.tensors()[0]
        first_layer["kernel"] /= std[:, None]
        first_layer["bias"] -= mean @ first_layer["kernel"]
        return folded

    def for_scoring(self) -> "Network":
        """Return an inference-only network with the same predictions up to rounding. Do not train or save it.

        Dropout is removed, and batch normalisation between two dense layers is folded into the second.
        """
        retained = []
        for layer, params in zip(
            self.layers, self.with_values(self.values.astype(np.float64)).tensors()
        ):
            if layer.kind == "dense" and [
                previous.kind for previous, _ in retained[-2:]
            ] == ["dense", "batch_norm"]:
                _, norm = retained.pop()
                scale = norm["gamma"] / np.sqrt(norm["moving_variance"] + NORM_EPSILON)
                params["bias"] += (norm["beta"] - norm["moving_mean"] * scale) @ params[
                    "kernel"
                ]
                params["kernel"] *= scale[:, None]
            if layer.kind != "dropout":
                retained.append((layer, params))
        values = np.concatenate(
            [tensor.ravel() for _, params in retained for tensor in params.values()]
        )
        return Network(self.inputs, tuple(layer for layer, _ in retained), values)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of ``x``, using the stored normalisation statistics and no dropout."""
        output = np.empty(len(x))
        for rows, stack in _iter_batches(self, x, SLICE_ROWS):
            output[rows] = stack.forward(x[rows])
        return output

    def gradient(
        self, x: np.ndarray, y: np.ndarray, rng=None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the sum of squared errors, and each row's error. ``rng`` enables training mode."""
        total_grad = np.zeros_like(self.values)
        errors = np.empty(len(x))
        batch_grad = self.with_values(np.zeros_like(self.values))
        for rows, stack in _iter_batches(self, x, SLICE_ROWS, batch_grad, rng):
            errors[rows] = stack.forward(x[rows]) - y[rows]
            stack.backward(2 * errors[rows])
            total_grad += batch_grad.values
        return total_grad, errors


@dataclass(eq=False)
class Adam:
    """Adam optimizer state, updated in place: a network and decaying sums of its gradients and squared gradients."""

    network: Network
    first: np.ndarray
    second: np.ndarray
    steps: float = 0

    @classmethod
    def start(cls, network: Network) -> "Adam":
        """Initialise an optimizer for a copy of the network."""
        values = network.values
        return cls(
            network.with_values(values.copy()),
            np.zeros_like(values),
            np.zeros_like(values),
        )

    def pack(self) -> np.ndarray:
        """Flatten the state into one vector. A weighted mean of such vectors is also a valid state."""
        return np.concatenate(
            [self.network.values, self.first, self.second, [self.steps]],
            dtype=self.first.dtype,
        )

    def unpack(self, packed: np.ndarray) -> "Adam":
        """Create a new state for the same architecture from a vector returned by ``pack``."""
        values, first, second = (
            _allocate_aligned(part.shape, self.first.dtype, part)
            for part in np.split(packed[:-1], 3)
        )
        return Adam(self.network.with_values(values), first, second, float(packed[-1]))

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update. ``gradient`` is overwritten as scratch space to keep the update within the CPU cache."""
        self.steps += 1
        # Total weight of each decaying sum; dividing by it gives Adam's bias-corrected moment.
        first_weight, second_weight = (
            (1 - beta**self.steps) / (1 - beta) for beta in (ADAM_BETA1, ADAM_BETA2)
        )
        vectors = [
            array.reshape(-1)
            for array in (self.network.values, self.first, self.second, gradient)
        ]
        for start in range(0, gradient.size, PIECE_VALUES):
            values, first, second, grads = (
                vector[start : start + PIECE_VALUES] for vector in vectors
            )
            first *= ADAM_BETA1
            first += grads
            second *= ADAM_BETA2
            second += np.multiply(grads, grads, out=grads)
            update = np.sqrt(second, out=grads)
            update += ADAM_EPSILON * math.sqrt(second_weight)
            np.divide(first, update, out=update)
            update *= learning_rate * math.sqrt(second_weight) / first_weight
            values -= update

    def run_batches(
        self, x: np.ndarray, y: np.ndarray, batch_size: int, learning_rate: float, rng
    ) -> np.ndarray:
        """Shuffle the rows, apply one update per mini-batch and return the per-row training errors."""
        [(trained, errors)] = self.run_copies([(x, y, rng)], batch_size, learning_rate)
        self.network.values[:], self.first[:], self.second[:] = (
            trained.network.values,
            trained.first,
            trained.second,
        )
        self.steps = trained.steps
        return errors

    def run_copies(
        self, blocks: Sequence[Block], size: int, learning_rate: float
    ) -> list[tuple["Adam", np.ndarray]]:
        """Train one replica per block for an epoch of shuffled mini-batches, and return each one's state and errors.

        Updates are vectorised across all replicas that still have a full batch, because NumPy call overhead outweighs
        the arithmetic for a small network. Each replica's result is independent of the others.
        """
        longest_first = sorted(
            range(len(blocks)), key=lambda block_index: -len(blocks[block_index][0])
        )
        inputs, labels, rngs = zip(
            *(blocks[block_index] for block_index in longest_first)
        )
        x, y = (
            np.empty((len(blocks), *arrays[0].shape), arrays[0].dtype)
            for arrays in (inputs, labels)
        )
        for replica, rng in enumerate(rngs):
            order = rng.permutation(len(labels[replica]))
            x[replica, : len(order)], y[replica, : len(order)] = inputs[replica].take(
                order, 0
            ), labels[replica].take(order)
        samplers = [_make_word_sampler(rng) for rng in rngs]
        errors = np.empty_like(y)

        num_params = self.first.size
        padding = -num_params % (CACHE_LINE_BYTES // self.first.itemsize)
        values, first, second, grads = _allocate_aligned(
            (4, len(blocks), num_params + padding), self.first.dtype, 0
        )
        values[:, :num_params], first[:, :num_params], second[:, :num_params] = (
            self.network.values,
            self.first,
            self.second,
        )

        def train_replicas(
            replicas: slice, start: int, num_batches: int, rows: int
        ) -> None:
            if not num_batches or not rows:
                return
            network, gradient = (
                self.network.with_values(array[replicas]) for array in (values, grads)
            )
            state = Adam(
                network, first[replicas], second[replicas], self.steps + start // size
            )
            masks = _iter_dropout_masks(network, rows, num_batches, samplers[replicas])
            stack = _Stack(network, rows, np.result_type(x, values), gradient, masks)
            for offset in range(start, start + num_batches * rows, rows):
                batch = replicas, slice(offset, offset + rows)
                stack.backward(
                    np.subtract(stack.forward(x[batch]), y[batch], out=errors[batch])
                    * (2 / rows)
                )
                state.step(gradient.values, learning_rate)

        results, batches_done = {}, 0
        for replica, block_index in reversed(list(enumerate(longest_first))):
            full_batches, remainder = divmod(len(labels[replica]), size)
            train_replicas(
                slice(replica + 1),
                batches_done * size,
                full_batches - batches_done,
                size,
            )
            train_replicas(
                slice(replica, replica + 1), full_batches * size, 1, remainder
            )
            batches_done, network = full_batches, self.network.with_values(
                values[replica, :num_params]
            )
            trained = Adam(
                network,
                first[replica, :num_params],
                second[replica, :num_params],
                self.steps + full_batches + bool(remainder),
            )
            results[block_index] = trained, errors[replica, : len(labels[replica])]
        return [results[block_index] for block_index in range(len(blocks))]


def _iter_batches(
    network: Network, x: np.ndarray, size: int, gradients=None, rng=None
) -> Iterator[tuple[slice, "_Stack"]]:
    """Yield each batch's row slice and a layer stack sized for that batch."""
    sampler = None if rng is None else _make_word_sampler(rng)
    for start in range(0, len(x), size):
        rows = min(size, len(x) - start)
        if not start or rows < size:
            masks = sampler and _iter_dropout_masks(
                network, rows, (len(x) - start) // rows, [sampler]
            )
            stack = _Stack(
                network, rows, np.result_type(x, network.values), gradients, masks
            )
        yield slice(start, start + size), stack


def _make_word_sampler(rng: np.random.Generator) -> RandomWordSampler:
    """Return a sampler of the raw 32-bit words that a 64-bit generator would use for its next float32 values."""
    state = rng.bit_generator.state
    buffered = np.array([state["uinteger"]] if state["has_uint32"] else [], np.uint32)

    def sample_words(count):
        nonlocal buffered
        words = rng.bit_generator.random_raw((count - len(buffered) + 1) // 2).view(
            np.uint32
        )
        if len(buffered):
            words = np.concatenate([buffered, words])
        buffered = words[count:].copy()
        return words[:count]

    return sample_words


def _iter_dropout_masks(
    network: Network, rows: int, num_batches: int, samplers: Sequence[RandomWordSampler]
) -> Iterator[np.ndarray]:
    """Yield a mask for each dropout layer of each batch, in order: 1 keeps a unit and 0 drops it."""
    width = len(network.inputs)
    words_per_batch = 0
    mask_specs = []
    for layer in network.layers:
        if layer.kind == "dense":
            width = layer.units
        elif layer.kind == "dropout":
            # The top 24 bits of a word determine its float32 value in [0, 1).
            mask_specs.append(
                (
                    slice(words_per_batch, words_per_batch + rows * width),
                    math.ceil(np.float32(layer.rate) * 2**24) << 8,
                )
            )
            words_per_batch += rows * width
    prefetch_batches = min(max(WORDS_AHEAD // words_per_batch, 1), num_batches)
    keep_mask = np.empty((prefetch_batches, len(samplers), words_per_batch), bool)
    masks = [
        keep_mask.view(np.uint8)[..., span].reshape(
            prefetch_batches, *network.values.shape[:-1], rows, -1
        )
        for span, _ in mask_specs
    ]
    for start in range(0, num_batches, prefetch_batches):
        count = min(prefetch_batches, num_batches - start)
        for replica, sampler in enumerate(samplers):
            words = sampler(count * words_per_batch).reshape(count, words_per_batch)
            for span, threshold in mask_specs:
                keep_mask[:count, replica, span] = words[:, span] >= threshold
        for batch in range(count):
            for mask in masks:
                yield mask[batch]


class _Stack:
    """A network's layers for a fixed batch size. Gradients go to ``gradients``; ``masks`` enables training mode.

    Layers operate in place on buffers reused across batches, and share the ``scratch`` and ``zeros`` buffers, because
    extra arrays would evict the weights and Adam's moments from the CPU cache. An output is therefore valid only until
    the next call.
    """

    def __init__(
        self,
        network: Network,
        rows: int,
        dtype: np.dtype,
        gradients: Network | None,
        masks: Iterator | None,
    ):
        batch_shape = (*network.values.shape[:-1], rows)
        self._input = activations = _allocate_aligned(
            (*batch_shape, len(network.inputs)), dtype
        )
        self._steps = []
        max_width = max(
            len(network.inputs), *(layer.units or 0 for layer in network.layers)
        )
        shared_buffers = [
            _allocate_aligned((math.prod(batch_shape) * max_width,), dtype, content)
            for content in (None, 0)
        ]
        for layer, params, grads in zip(
            network.layers,
            network.tensors(),
            gradients.tensors() if gradients else repeat(None),
        ):
            if layer.kind == "dense":
                layer_input, activations = activations, _allocate_aligned(
                    (*batch_shape, layer.units), dtype
                )
            scratch, zeros = (
                buffer[: activations.size].reshape(activations.shape)
                for buffer in shared_buffers
            )
            if layer.kind == "dense":
                self._steps.append(
                    _build_dense(
                        params,
                        grads,
                        layer_input,
                        activations,
                        scratch,
                        first=not self._steps,
                    )
                )
                if layer.activation == "relu":
                    self._steps.append(
                        _build_relu(activations, scratch, zeros, remember=bool(grads))
                    )
            elif layer.kind == "batch_norm":
                self._steps.append(
                    _build_batch_norm(
                        params, grads, activations, scratch, training=masks is not None
                    )
                )
            elif masks is not None:
                self._steps.append(_build_dropout(layer.rate, activations, masks))
        self._output = activations[..., 0]

    def forward(self, x: np.ndarray) -> np.ndarray:
        self._input[:] = x
        for forward, _ in self._steps:
            forward()
        return self._output

    def backward(self, output_grad: np.ndarray) -> None:
        """Write the loss gradient of every trainable tensor to ``gradients``. Call once after each ``forward``.

        Each layer reads its output gradient from its output buffer and writes its input gradient to its input buffer.
        """
        self._output[:] = output_grad
        for _, backward in reversed(self._steps):
            backward()


def _make_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray
) -> Callable[[], np.ndarray]:
    """Return a function that writes ``left @ right`` to ``out``, in two halves if that avoids OpenBLAS copies."""
    *replica_dims, rows, _ = left.shape
    if (
        DIRECT_PRODUCT < rows * math.prod(right.shape[-2:]) <= 2 * DIRECT_PRODUCT
        and rows % 2 == 0
    ):
        left, out = (
            matrix.reshape(*replica_dims, 2, rows // 2, -1) for matrix in (left, out)
        )
        right = right[..., None, :, :]
    return partial(np.matmul, left, right, out)


def _make_transposed_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray, scratch: np.ndarray
) -> Callable:
    """Return a function that writes ``left @ right.T`` to ``out``.

    OpenBLAS copies a transposed operand unless both are transposed, so the smaller ``left`` is stored transposed in
    ``scratch``. NumPy bypasses BLAS for single-column operands, so those are padded with a column of zeros.
    """
    if left.shape[-1] == 1:
        padded = [
            np.zeros((*operand.shape[:-2], 2, operand.shape[-2]), out.dtype).mT
            for operand in (left, right)
        ]
        copy_pairs = [
            (buffer[..., :1], operand) for buffer, operand in zip(padded, (left, right))
        ]
        multiply = _make_matmul(padded[0], padded[1].mT, out)
    elif math.prod(out.shape[-2:]) <= DIRECT_TRANSPOSED:
        return _make_matmul(left, right.mT, out)
    else:
        left_column_major = scratch.reshape(left.mT.shape).mT
        copy_pairs, multiply = [(left_column_major, left)], _make_matmul(
            left_column_major, right.mT, out
        )

    def copy_and_multiply():
        for buffer, operand in copy_pairs:
            buffer[:] = operand
        multiply()

    return copy_and_multiply


def _make_column_sum(matrix: np.ndarray) -> Callable[[], np.ndarray]:
    """Return a function that sums each column. Multiplying by two rows of ones is faster and sums in row order."""
    *replica_dims, rows, width = matrix.shape
    if width == 1:
        return partial(np.add.reduce, matrix, -2)
    ones = np.ones((2, rows), matrix.dtype)
    sums = _allocate_aligned((*replica_dims, 2, width), matrix.dtype)
    first_row = sums[..., 0, :]

    def sum_columns():
        np.matmul(ones, matrix, sums)
        return first_row

    return sum_columns


def _apply_rowwise(
    operation: np.ufunc, matrix: np.ndarray, row: np.ndarray, scratch: np.ndarray
) -> None:
    """Combine each matrix row with ``row`` in place. Tiling ``row`` into ``scratch`` is faster than broadcasting."""
    scratch[:] = row[..., None, :]
    operation(matrix, scratch, matrix)


def _build_dense(params, grads, layer_input, activations, scratch, first):
    kernel = params["kernel"]
    bias = params["bias"]
    sum_activations = _make_column_sum(activations)
    apply_kernel = _make_matmul(layer_input, kernel, activations)
    compute_input_grad = _make_transposed_matmul(
        activations, kernel, layer_input, scratch
    )
    compute_kernel_grad = grads and _make_matmul(
        layer_input.mT, activations, grads["kernel"]
    )

    def forward():
        apply_kernel()
        _apply_rowwise(np.add, activations, bias, scratch)

    def backward():
        compute_kernel_grad()
        grads["bias"][:] = sum_activations()
        if not first:
            compute_input_grad()

    return forward, backward


def _build_relu(activations, scratch, zeros, remember):
    active_mask = np.empty(activations.shape, bool)
    # Casting to float is faster from uint8 than from bool.
    mask_bytes = active_mask.view(np.uint8)

    def forward():
        np.maximum(activations, zeros, out=activations)
        if remember:
            np.greater(activations, zeros, out=active_mask)

    def backward():
        scratch[:] = mask_bytes
        np.multiply(activations, scratch, out=activations)

    return forward, backward


def _build_batch_norm(params, grads, activations, scratch, training):
    rows, one, epsilon, update_rate = (
        np.array(c, activations.dtype)
        for c in (activations.shape[-2], 1, NORM_EPSILON, 1 - NORM_MOMENTUM)
    )
    inv_std = one / np.sqrt(params["moving_variance"] + epsilon)
    normalised = _allocate_aligned(activations.shape, activations.dtype)
    sum_activations = _make_column_sum(activations)
    sum_scratch = _make_column_sum(scratch)

    def forward():
        mean = sum_activations() / rows if training else params["moving_mean"]
        _apply_rowwise(np.subtract, activations, mean, scratch)
        if training:
            np.multiply(activations, activations, out=scratch)
            variance = sum_scratch() / rows
            params["moving_mean"] += update_rate * (mean - params["moving_mean"])
            params["moving_variance"] += update_rate * (
                variance - params["moving_variance"]
            )
            np.divide(one, np.sqrt(variance + epsilon), out=inv_std)
        _apply_rowwise(np.multiply, activations, inv_std, scratch)
        if grads:
            normalised[:] = activations
        _apply_rowwise(np.multiply, activations, params["gamma"], scratch)
        _apply_rowwise(np.add, activations, params["beta"], scratch)

    def backward():
        np.multiply(activations, normalised, out=scratch)
        grads["gamma"][:], grads["beta"][:] = sum_scratch(), sum_activations()
        if training:
            _apply_rowwise(np.subtract, activations, grads["beta"] / rows, scratch)
            _apply_rowwise(np.multiply, normalised, grads["gamma"] / rows, scratch)
            np.subtract(activations, normalised, out=activations)
        _apply_rowwise(np.multiply, activations, params["gamma"] * inv_std, scratch)

    return forward, backward


def _build_dropout(rate, activations, masks):
    mask = _allocate_aligned(activations.shape, activations.dtype)
    scale = np.array(1 / (1 - rate), activations.dtype)

    def forward():
        mask[:] = next(masks)
        np.multiply(activations, np.multiply(mask, scale, out=mask), out=activations)

    return forward, partial(np.multiply, activations, mask, activations)


# Pickle this module by value with task closures, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
