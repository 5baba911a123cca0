"""Binary vector codes from iterative quantisation (ITQ; Gong and Lazebnik, 2011), and hash tables to search them.

Vectors are L2-normalised, centred and projected onto their principal axes. Rotations are then
learned that move them close to the vertices of a hypercube, which balances the bits.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE_WORDS = 4
CODE_BITS = 64 * CODE_WORDS
MAX_AXES = 64

_ITERATIONS = 20
_N_TRIAL_PAIRS = 4_000
# Centring on a tight cluster would scatter its codes. With this cap, centring at most doubles an angle.
_MAX_SHIFT = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Encodes unit vectors as binary codes of ``CODE_WORDS`` 64-bit words."""

    centre: np.ndarray
    axes: np.ndarray
    rotations: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Quantiser":
        """Fit enough independently initialised rotations to produce ``CODE_BITS`` bits."""
        mean = sample.mean(axis=0)
        centre = mean * _MAX_SHIFT / max(np.linalg.norm(mean), _MAX_SHIFT)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_AXES:]
        rotations = [
            fit_itq_rotation(centred @ axes, rng)
            for _ in range(math.ceil(CODE_BITS / axes.shape[1]))
        ]
        return cls(centre, axes, np.hstack(rotations)[:, :CODE_BITS])

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one row of 64-bit words."""
        signs = (unit_vectors - self.centre) @ self.axes @ self.rotations > 0
        return np.packbits(signs, axis=1, bitorder="little").view(np.uint64)


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing: candidate pairs match on one table's masked bits and are within Hamming distance ``radius``."""

    masks: np.ndarray
    radius: int

    @classmethod
    def design(
        cls,
        bit_flips: np.ndarray,
        key_bits: int,
        recall: float,
        rng: np.random.Generator,
    ) -> "HammingIndex":
        """Add hash tables until they reach ``recall`` on the trial pairs, given as the XOR of each pair's codes.

        Tables use disjoint subsets of the code's bits, which are reshuffled once too few remain.
        """
        masks = []
        unused_bits = []
        recalled = np.zeros(len(bit_flips), bool)
        while recalled.mean() < recall:
            if len(unused_bits) < key_bits:
                unused_bits = rng.permutation(CODE_BITS).tolist()
            table_bits = unused_bits[:key_bits]
            unused_bits = unused_bits[key_bits:]
            masks.append(
                np.packbits(
                    np.isin(np.arange(CODE_BITS), table_bits), bitorder="little"
                ).view(np.uint64)
            )
            recalled |= ~(bit_flips & masks[-1]).any(axis=1)
        return cls(np.array(masks), int(np.bitwise_count(bit_flips).sum(axis=1).max()))

    def candidates(
        self, table_idx: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the candidate pairs in one bucket, excluding those found by an earlier table."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in range(CODE_WORDS):
            distances += np.bitwise_count(left[:, word, None] ^ right[:, word])
        is_candidate = distances <= self.radius
        for mask in self.masks[:table_idx]:
            if not is_candidate.any():
                break
            masked = (
                (np.vstack([left, right]) & mask).view(f"V{8 * CODE_WORDS}").ravel()
            )
            keys = np.unique(masked, return_inverse=True)[1].astype(np.int32)
            is_candidate &= keys[: len(left), None] != keys[len(left) :]
        return is_candidate


def fit_itq_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Fit a rotation by alternately binarising the points and solving the orthogonal Procrustes problem."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def simulate_bit_flips(
    quantiser: Quantiser, sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the code bits that flip when sample vectors are rotated to exactly the given cosine similarity.

    Vectors are perturbed along the principal axes, where their codes change the most.
    """
    originals = sample[rng.integers(len(sample), size=_N_TRIAL_PAIRS)]
    directions = (
        rng.standard_normal((len(originals), quantiser.axes.shape[1]))
        @ quantiser.axes.T
    )
    directions -= (directions * originals).sum(axis=1, keepdims=True) * originals
    directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-12)
    return quantiser.encode(originals) ^ quantiser.encode(
        cosine * originals + math.sqrt(1 - cosine**2) * directions
    )


def to_unit_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert finite, non-zero vectors to L2-normalised float64 rows, zero-padded to ``n_dims``."""
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
