"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each chunk passes through a convolution, max pooling
and a hidden layer, and the resulting embeddings are mean-pooled to predict one probability per
text. The whole text therefore contributes, with all chunks weighted equally.

A filter's receptive field is too narrow to detect repetition, so each byte also has a repeat flag
indicating whether the byte sequence starting there occurred shortly before.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

CHUNK_BYTES = 256
FILTER_BYTES = 4
N_FILTERS = 16
N_HIDDEN = 16
# Adjacent chunks overlap enough for every filter window to fit entirely within one chunk.
STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES
# A byte is flagged as repeated if the 8-gram starting there also starts at most this many bytes earlier.
REPEAT_LOOKBACK = 24

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_CHUNK_BATCH_SIZE = 32

# Bytes in a character class share some weights, so a few examples generalise to the whole class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    string.punctuation,
)


class Network(NamedTuple):
    """Network weights. ``filters`` has axes (filter offset, byte feature, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _build_byte_features() -> np.ndarray:
    """Encode all 512 flagged and unflagged bytes as character class, down-weighted one-hot value and repeat flag."""
    class_indices = [
        next(
            (i for i, chars in enumerate(_CHARACTER_CLASSES) if chr(byte) in chars),
            len(_CHARACTER_CLASSES),
        )
        for byte in range(256)
    ]
    base_features = np.hstack(
        [np.eye(len(_CHARACTER_CLASSES) + 1)[class_indices], 0.3 * np.eye(256)]
    )
    return np.hstack(
        [np.vstack([base_features, base_features]), np.repeat([[0], [1]], 256, axis=0)]
    ).astype(np.float32)


_BYTE_FEATURES = _build_byte_features()


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks, one per row, and the chunk count per text. An empty text yields one chunk of padding."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    lengths = np.array([len(text) for text in padded])
    chunk_counts = -((CHUNK_BYTES - lengths) // STRIDE) + 1
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    chunk_indices = (
        np.arange(chunk_counts.sum())
        - (np.cumsum(chunk_counts) - chunk_counts)[text_indices]
    )
    starts = (np.cumsum(lengths) - lengths)[text_indices] + np.minimum(
        chunk_indices * STRIDE, lengths[text_indices] - CHUNK_BYTES
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        chunk_counts,
    )


def mark_repeated_bytes(chunks: np.ndarray) -> np.ndarray:
    """Return byte values, one column per chunk, with 256 added where a repeated 8-gram starts."""
    ngrams = np.ndarray(
        (len(chunks), CHUNK_BYTES - 7),
        "<u8",
        chunks.tobytes(),
        strides=(CHUNK_BYTES, 1),
    ).T.copy()
    is_repeated = np.zeros((CHUNK_BYTES, len(chunks)), bool)
    for distance in range(1, REPEAT_LOOKBACK + 1):
        is_repeated[distance : len(ngrams)] |= ngrams[distance:] == ngrams[:-distance]
    return chunks.T + np.uint16(256) * (is_repeated & (chunks.T != _PADDING[0]))


def _convolve(tables: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return activations by position, chunk and filter. With one symbol per position, this is a sum of lookups."""
    n_positions = CHUNK_BYTES - FILTER_BYTES + 1
    symbols = symbols.astype(np.intp, order="C")
    activations = tables[0].take(symbols[:n_positions], axis=0)
    for offset in range(1, FILTER_BYTES):
        activations += tables[offset].take(
            symbols[offset : offset + n_positions], axis=0
        )
    return activations


def _convolve_and_max_pool(
    tables: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum activation and its position per chunk and filter. Chunks are batched to limit memory use."""
    batches = np.split(
        symbols, range(_CHUNK_BATCH_SIZE, symbols.shape[1], _CHUNK_BATCH_SIZE), axis=1
    )
    batch_activations = (_convolve(tables, batch) for batch in batches)
    pooled, max_positions = zip(
        *(
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in batch_activations
        )
    )
    return np.vstack(pooled), np.vstack(max_positions)


def _forward_head(
    network: Network, pooled: np.ndarray, chunk_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute chunk embeddings, mean text embeddings and text probabilities from max-pooled activations."""
    chunk_embeddings = np.tanh(pooled @ network.hidden + network.hidden_bias)
    text_embeddings = (
        np.add.reduceat(chunk_embeddings, np.cumsum(chunk_counts) - chunk_counts)
        / chunk_counts[:, None]
    )
    return (
        chunk_embeddings,
        text_embeddings,
        1 / (1 + np.exp(-(text_embeddings @ network.output + network.output_bias))),
    )


def build_lookup_tables(network: Network) -> np.ndarray:
    """Precompute each flagged or unflagged byte's contribution to each filter at each filter offset."""
    return _BYTE_FEATURES @ network.filters.astype(np.float32)


def predict_probabilities(
    network: Network, tables: np.ndarray, texts: Sequence[bytes]
) -> np.ndarray:
    """Predict a probability for each full text, using the network's ``tables`` from :func:`build_lookup_tables`."""
    chunks, chunk_counts = chunk_texts(texts)
    batches = np.split(chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE))
    pooled = np.vstack(
        [_convolve(tables, mark_repeated_bytes(batch)).max(axis=0) for batch in batches]
    )
    return _forward_head(network, pooled, chunk_counts)[2]


def compute_gradient(
    network: Network, examples: Sequence[np.ndarray], labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean cross-entropy. Each example is an output of :func:`mark_repeated_bytes`."""
    symbols = np.hstack(examples)
    chunk_counts = np.array([example.shape[1] for example in examples])
    pooled, max_positions = _convolve_and_max_pool(
        build_lookup_tables(network), symbols
    )
    chunk_embeddings, text_embeddings, probabilities = _forward_head(
        network, pooled, chunk_counts
    )

    grad_logits = (probabilities - labels) / len(labels)
    grad_hidden = np.outer(
        np.repeat(grad_logits / chunk_counts, chunk_counts), network.output
    ) * (1 - chunk_embeddings**2)
    grad_pooled = grad_hidden @ network.hidden.T
    # Max pooling propagates gradients only to the bytes in each filter's maximum-activation window.
    grad_tables = np.zeros((FILTER_BYTES, len(_BYTE_FEATURES), N_FILTERS), np.float32)
    for offset in range(FILTER_BYTES):
        selected_symbols = symbols[
            max_positions + offset, np.arange(len(max_positions))[:, None]
        ]
        np.add.at(
            grad_tables[offset],
            (selected_symbols, np.arange(N_FILTERS)),
            grad_pooled.astype(np.float32),
        )
    return Network(
        _BYTE_FEATURES.T @ grad_tables,
        pooled.T @ grad_hidden,
        grad_hidden.sum(0),
        grad_logits @ text_embeddings,
        grad_logits.sum(),
    )


def fit(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    *,
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.02
) -> Network:
    """Train the network with Adam and weight decay. Each example is an array of one text's chunks."""
    rng, examples = np.random.default_rng(seed), [
        mark_repeated_bytes(chunks) for chunks in examples
    ]
    network = Network(
        filters=rng.normal(0, 0.1, (FILTER_BYTES, _BYTE_FEATURES.shape[1], N_FILTERS)),
        hidden=rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        hidden_bias=np.zeros(N_HIDDEN),
        output=rng.normal(0, N_HIDDEN**-0.5, N_HIDDEN),
        output_bias=np.zeros(1),
    )
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        gradients = compute_gradient(
            network, [examples[index] for index in batch_indices], labels[batch_indices]
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
            weights -= (
                learning_rate * (1 - (step - 1) / steps) * (update + 0.1 * weights)
            )
    return network
