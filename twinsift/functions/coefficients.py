"""Seeded coefficients ``(a, b)`` of the permutations ``h * a + b``, one per signature position."""

from __future__ import annotations

import numpy as np

from twinsift.functions.minhash import MERSENNE_PRIME, Coefficients

# Linear congruential generator constants from the Java SE specification of java.util.Random.
_MULTIPLIER = 0x5DEECE66D
_INCREMENT = 0xB
_STATE_MASK = 2**48 - 1
_INT_MAX = 2**31 - 1


class _JvmRandom:
    """Bounded random integer generator matching the JVM's standard generator for the same seed."""

    def __init__(self, seed: int) -> None:
        self._state = (seed ^ _MULTIPLIER) & _STATE_MASK

    def _int_below(self, bound: int) -> int:
        while True:
            self._state = (self._state * _MULTIPLIER + _INCREMENT) & _STATE_MASK
            bits = self._state >> 17
            if bound & (bound - 1) == 0:
                return bound * bits >> 31
            if bits - bits % bound + bound - 1 <= _INT_MAX:
                return bits % bound

    def below(self, bound: int) -> int:
        """Draw from ``[0, bound)``, randomly halving the range until a 31-bit draw covers it."""
        low = 0
        while bound >= _INT_MAX:
            if self._int_below(2) == 0:
                low += bound - bound // 2
            bound //= 2
        return low + self._int_below(bound)


def signed_coefficients(num_perm: int, seed: int = 0) -> Coefficients:
    """Generate signed-profile coefficients. Increasing ``num_perm`` preserves the earlier pairs."""
    rng = _JvmRandom(seed)
    return tuple(
        (1 + rng.below(MERSENNE_PRIME - 1), rng.below(MERSENNE_PRIME))
        for _ in range(num_perm)
    )


def unsigned_coefficients(num_perm: int, seed: int = 0) -> Coefficients:
    """Generate unsigned-profile coefficients, drawing all multipliers before the offsets."""
    lower_bounds = np.repeat([[1], [0]], num_perm, axis=1)
    samples = np.random.RandomState(seed).randint(
        lower_bounds, MERSENNE_PRIME, dtype=np.uint64
    )
    return tuple(zip(*samples.tolist()))


def wrapping_coefficients(num_perm: int, seed: int = 0) -> Coefficients:
    """Generate coefficients with odd multipliers, which permute 64-bit ints without a modulus."""
    samples = np.random.RandomState(seed).randint(
        0, 2**63 - 1, (num_perm, 2), dtype=np.int64
    )
    return tuple((a | 1, b) for a, b in samples.tolist())
