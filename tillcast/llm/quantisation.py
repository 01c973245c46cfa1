"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011), with multi-index hashing.

Vectors are centred and projected onto their principal axes. A rotation is then learnt that brings them close to the
vertices of a hypercube, so that their signs give balanced bits. Longer codes use several randomly initialised
rotations. Each code is split into equal substrings, one per table, and vectors that match on any substring are compared.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_AXES = 64
_ROTATION_STEPS = 30
_MIN_TABLES = 8
_MAX_KEY_BITS = 48
# The Hamming radius is this many standard deviations above the mean distance of a pair at the similarity threshold.
_RADIUS_DEVIATIONS = 4


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors in ``tables * key_bits`` bits. Pairs beyond Hamming distance ``radius`` skip exact comparison."""

    mean: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        buckets: float,
        cosine: float,
        recall: float,
        max_tables: int,
        seed: int,
    ) -> Self:
        """Learn codes such that a pair with similarity exactly ``cosine`` shares a key with probability ``recall``.

        The per-bit agreement rate of such pairs is estimated from the sample. Keys are long enough to give about
        ``buckets`` buckets per table, unless that would require more than ``max_tables`` tables.
        """
        rng = np.random.default_rng(seed)
        # Shrink the mean toward zero, since a small sample's mean is a noisy estimate of the population mean.
        mean = sample.sum(axis=0) / (len(sample) + _MAX_AXES)
        centred = sample - mean
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_AXES:]
        projection = axes @ learn_rotation(centred @ axes, rng)
        neighbours = _rotate_to_cosine(sample, cosine, rng) - mean
        agreement = float(
            np.clip(
                np.mean((centred @ projection > 0) == (neighbours @ projection > 0)),
                0.5,
                0.95,
            )
        )
        agreement = min(agreement, 1 - math.acos(cosine) / math.pi)

        def count_required_tables(bits: int) -> int:
            return max(
                _MIN_TABLES,
                math.ceil(math.log1p(-recall) / math.log1p(-(agreement**bits))),
            )

        key_bits = min(_MAX_KEY_BITS, math.ceil(math.log2(max(buckets, 2))))
        while key_bits > 1 and count_required_tables(key_bits) > max_tables:
            key_bits -= 1
        code_bits = count_required_tables(key_bits) * key_bits
        while projection.shape[1] < code_bits:
            projection = np.hstack(
                [projection, axes @ learn_rotation(centred @ axes, rng)]
            )
        radius = code_bits * (1 - agreement) + _RADIUS_DEVIATIONS * math.sqrt(
            code_bits * agreement * (1 - agreement)
        )
        return cls(
            mean,
            projection[:, :code_bits],
            count_required_tables(key_bits),
            key_bits,
            math.ceil(radius),
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code, packed into 64-bit integers."""
        bits = (unit_vectors - self.mean) @ self.projection > 0
        return np.packbits(
            np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1
        ).view(np.int64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Split each code into one integer key per table."""
        bits = np.unpackbits(
            codes.view(np.uint8), axis=1, count=self.tables * self.key_bits
        )
        return bits.reshape(len(codes), self.tables, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )

    def within_radius(
        self, left_codes: np.ndarray, right_codes: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix marking the pairs of codes within the Hamming radius."""
        distances = np.zeros((len(left_codes), len(right_codes)), np.uint16)
        for left, right in zip(
            left_codes.view(np.uint64).T, right_codes.view(np.uint64).T, strict=True
        ):
            distances += np.bitwise_count(left[:, None] ^ right)
        return distances <= self.radius


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Alternate between quantising the points by sign and fitting the best rotation. Unused directions are unchanged."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1], points.shape[1])))[0]
    for _ in range(steps):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow on extreme values. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _rotate_to_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector roughly toward a random sample vector, so its similarity to the original is ``cosine``."""
    directions = rng.permutation(sample) + rng.normal(0, 1e-3, sample.shape)
    orthogonal = l2_normalise(
        directions - (directions * sample).sum(axis=1, keepdims=True) * sample
    )
    return cosine * sample + math.sqrt(1 - cosine**2) * orthogonal
