"""A small byte-level convolutional neural network, implemented in NumPy.

Each text is split into overlapping chunks. Each filter is convolved with a chunk's one-hot encoded
bytes, followed by max pooling and ReLU. The mean and maximum activations across chunks feed a
sigmoid output: the mean captures the text's overall content, the maximum any localized pattern.
"""

from dataclasses import dataclass

import numpy as np

from shoptrail.llm.batches import lengths_to_offsets, ranges

CHUNK_BYTES = 256
FILTER_WIDTH = 6
FILTERS = 16
# Chunks overlap so that every filter window is fully contained in at least one chunk.
STRIDE = CHUNK_BYTES - FILTER_WIDTH + 1
# Number of chunks convolved at once, small enough to keep the feature maps in the CPU cache.
CHUNKS_PER_BATCH = 32


def count_chunks(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chunks needed to cover each byte length. An empty text has one chunk."""
    return 1 + (np.maximum(lengths - CHUNK_BYTES, 0) + STRIDE - 1) // STRIDE


def extract_chunks(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Extract `counts` chunks from each text, evenly spaced from start to end.

    Returns one row of bytes per chunk. Texts shorter than a chunk are zero-padded.
    """
    text_ids = np.repeat(np.arange(len(counts)), counts)
    lengths = np.diff(offsets)[text_ids]
    scaled_starts = np.maximum(lengths - CHUNK_BYTES, 0) * ranges(
        np.zeros_like(counts), counts
    )
    starts = offsets[text_ids] + scaled_starts // np.maximum(counts[text_ids] - 1, 1)
    padded = np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_BYTES)[starts]
    return chunks * (np.arange(CHUNK_BYTES) < lengths[:, None])


@dataclass
class ByteNetwork:
    """A byte-level CNN binary classifier. `filters` is indexed by (offset, byte, filter)."""

    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random filters that predicts `prior` for every text."""
        return cls(
            rng.normal(0, 0.1, (FILTER_WIDTH, 256, FILTERS)),
            np.zeros(FILTERS),
            np.zeros(2 * FILTERS),
            np.array([np.log(prior / (1 - prior))]),
        )

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Predict a probability per text, where text `i` spans `counts[i]` consecutive chunks."""
        maxima = np.concatenate(
            [feature_maps.max(axis=0) for feature_maps in self._convolve(chunks)]
        )
        return self._output(self._pool(self._activate(maxima), counts))

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by parameter name."""
        positions, maxima = [], []
        for feature_maps in self._convolve(chunks):
            positions.append(feature_maps.argmax(axis=0))
            maxima.append(feature_maps.max(axis=0))
        positions = np.concatenate(positions)
        activations = self._activate(np.concatenate(maxima))
        features = self._pool(activations, counts)
        grad_logits = (self._output(features) - labels) / len(labels)

        text_ids = np.repeat(np.arange(len(counts)), counts)
        is_max = activations == features[text_ids, FILTERS:]
        n_ties = np.add.reduceat(
            is_max, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )[text_ids]
        mean_weights, max_weights = np.split(self.output_weights, 2)
        chunk_weights = (
            mean_weights / counts[text_ids, None] + max_weights * is_max / n_ties
        )
        grad_maxima = grad_logits[text_ids, None] * chunk_weights * (activations > 0)

        grad_filters = np.zeros_like(self.filters)
        for offset in range(FILTER_WIDTH):
            input_bytes = np.take_along_axis(chunks, positions + offset, axis=1)
            np.add.at(
                grad_filters[offset], (input_bytes, np.arange(FILTERS)), grad_maxima
            )
        return {
            "filters": grad_filters,
            "filter_biases": grad_maxima.sum(axis=0),
            "output_weights": grad_logits @ features,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray):
        """Yield (position, chunk, filter) feature maps, computing one-hot products as lookups."""
        tables = self.filters.astype(np.float32)
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            inputs = chunks[start : start + CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            feature_maps = tables[0].take(inputs[:STRIDE], axis=0)
            for offset in range(1, FILTER_WIDTH):
                feature_maps += tables[offset].take(
                    inputs[offset : offset + STRIDE], axis=0
                )
            yield feature_maps

    def _activate(self, maxima: np.ndarray) -> np.ndarray:
        return np.maximum(maxima + self.filter_biases, 0)

    @staticmethod
    def _pool(activations: np.ndarray, counts: np.ndarray) -> np.ndarray:
        starts = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(activations, starts) / counts[:, None]
        return np.hstack([means, np.maximum.reduceat(activations, starts)])

    def _output(self, features: np.ndarray) -> np.ndarray:
        logits = (features * self.output_weights).sum(axis=1) + self.output_bias
        return (1 + np.tanh(logits / 2)) / 2


def train_network(
    texts: list[np.ndarray],
    labels: np.ndarray,
    steps: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train deterministically on chunked texts, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(0)
    # Smooth the class prior with pseudocounts that assume four in five texts are positive.
    network = ByteNetwork.untrained((labels.sum() + 4) / (len(labels) + 5), rng)
    moments = {name: (0.0, 0.0) for name in vars(network)}
    for step in range(1, steps + 1 if texts else 0):
        batch_indices = rng.integers(len(texts), size=batch_size)
        chunks = np.concatenate([texts[index] for index in batch_indices])
        counts = np.array([len(texts[index]) for index in batch_indices])
        decayed_lr = learning_rate * (1 - (step - 1) / steps)
        for name, gradient in network.gradients(
            chunks, counts, labels[batch_indices]
        ).items():
            mean, mean_sq = moments[name]
            mean = 0.9 * mean + 0.1 * gradient
            mean_sq = 0.99 * mean_sq + 0.01 * gradient**2
            moments[name] = mean, mean_sq
            scale = np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6
            getattr(network, name)[...] -= decayed_lr * mean / (1 - 0.9**step) / scale
    return network
