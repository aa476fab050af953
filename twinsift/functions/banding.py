"""LSH banding: two texts form a candidate pair if their signatures match in at least one band."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions.minhash import slice_signature
from twinsift.limits import require_positive


@dataclass(frozen=True)
class Banding:
    """LSH band layout, stored as an inclusive range of signature positions per band."""

    ranges: tuple[tuple[int, int], ...]

    def __post_init__(self) -> None:
        if not self.ranges:
            raise ValueError("at least one band is needed")
        for first, last in self.ranges:
            if not 0 <= first <= last:
                raise ValueError(f"band {first}-{last} holds no position")

    @classmethod
    def of(cls, ranges: Iterable[tuple[int, int]]) -> Banding:
        """Create bands from inclusive position ranges, which may differ in width or overlap."""
        return cls(tuple((first, last) for first, last in ranges))

    @classmethod
    def fixed(cls, n_bands: int, band_width: int) -> Banding:
        """Create contiguous bands of equal width; positions after the last band are unused."""
        require_positive(n_bands=n_bands, band_width=band_width)
        offsets = range(0, n_bands * band_width, band_width)
        return cls.of((offset, offset + band_width - 1) for offset in offsets)

    @classmethod
    def derived(cls, num_perm: int, min_bands: int) -> Banding:
        """Create as many bands as fit, using the largest width that allows ``min_bands``."""
        require_positive(requested=min_bands)
        if min_bands > num_perm:
            raise ValueError(
                f"{min_bands} bands do not fit a signature of length {num_perm}"
            )
        band_width = num_perm // min_bands
        return cls.fixed(num_perm // band_width, band_width)

    @property
    def n_bands(self) -> int:
        return len(self.ranges)

    @property
    def n_positions(self) -> int:
        """The minimum signature length required by these bands."""
        return 1 + max(last for _, last in self.ranges)

    def bands(self, signature: Column) -> Column:
        """Split a signature into an array of band keys."""
        return F.array(
            *(slice_signature(signature, lo, hi - lo + 1) for lo, hi in self.ranges)
        )

    def shared_bands(self, left: Column, right: Column) -> Column:
        """Count the bands in which two signatures match exactly."""
        band_matches = F.zip_with(
            self.bands(left), self.bands(right), lambda a, b: a == b
        )
        return F.size(F.filter(band_matches, lambda is_match: is_match)).cast("bigint")

    def candidate_chance(self, jaccard: Column) -> Column:
        """Return the probability of a band match at this similarity, assuming disjoint bands."""
        miss_probability = F.lit(1.0)
        for first, last in self.ranges:
            miss_probability *= 1 - F.pow(jaccard, last - first + 1)
        return 1 - miss_probability
