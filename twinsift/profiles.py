"""MinHash LSH configuration profiles that determine which texts count as near-duplicates."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions import coefficients as seeded
from twinsift.functions import hashing, minhash
from twinsift.functions.banding import Banding
from twinsift.functions.evaluation import ColumnFunction
from twinsift.functions.minhash import Coefficients, Reduction
from twinsift.functions.text import alnum_tokens, shingles, word_tokens
from twinsift.limits import require_positive


@dataclass(frozen=True)
class Profile:
    """Settings for tokenization, shingling, MinHash and LSH banding.

    Texts with fewer than ``min_tokens`` tokens count as short. They share the same signature and
    therefore form one cluster, unless ``skip_short`` excludes them from bucketing.
    """

    tokenizer: ColumnFunction
    shingle_size: int
    min_tokens: int
    shingle_hash: ColumnFunction
    coefficients: Coefficients
    reduction: Reduction
    banding: Banding
    skip_short: bool = False

    def __post_init__(self) -> None:
        require_positive(
            num_perm=self.num_perm,
            shingle_size=self.shingle_size,
            min_tokens=self.min_tokens,
        )
        if self.banding.n_positions > self.num_perm:
            raise ValueError(
                f"the bands need {self.banding.n_positions} positions, "
                f"but the signature has {self.num_perm}"
            )

    @property
    def num_perm(self) -> int:
        return len(self.coefficients)

    def with_banding(self, banding: Banding) -> Profile:
        """Return a copy with the given banding, which must fit within the signature length."""
        return replace(self, banding=banding)

    def shingles(
        self, text: Column, transform: ColumnFunction = lambda shingle: shingle
    ) -> Column:
        """Return an array of the text's shingles, with ``transform`` applied to each."""
        return shingles(
            self.tokenizer(text), self.shingle_size, self.min_tokens, transform
        )

    def hashes(self, text: Column) -> Column:
        """Return an array of the text's shingle hashes."""
        return self.shingles(
            text, lambda shingle: self.shingle_hash(shingle).cast("bigint")
        )

    def minhash(self, hashes: Column, packed: bool = True) -> Column:
        """Compute a struct of ``signature`` and ``is_short`` from an array of shingle hashes."""
        return minhash.minhash(hashes, self.coefficients, self.reduction, packed)

    def describe(self) -> str:
        """Return a string representation of the settings that is stable across sessions."""
        variable_ids: dict[str, int] = {}
        expression = re.sub(
            r"\b[xyz]_\d+\b",
            lambda match: f"x{variable_ids.setdefault(match.group(), len(variable_ids))}",
            str(self.hashes(F.col("text"))),
        )
        reduction = self.reduction.__qualname__
        return repr(
            (expression, self.coefficients, reduction, self.banding, self.skip_short)
        )


def _resolve_coefficients(
    coefficients: Iterable[tuple[int, int]] | None,
    generate: Callable[[int, int], Coefficients],
    num_perm: int,
    seed: int,
) -> Coefficients:
    require_positive(num_perm=num_perm)
    if coefficients is None:
        return generate(num_perm, seed)
    pairs = tuple((int(a), int(b)) for a, b in coefficients)
    if len(pairs) != num_perm:
        raise ValueError(
            f"num_perm is {num_perm}, but {len(pairs)} coefficient pairs were given"
        )
    return pairs


def signed_profile(
    *,
    num_perm: int = 32,
    shingle_size: int = 3,
    min_tokens: int = 3,
    n_bands: int = 10,
    band_width: int = 3,
    seed: int = 0,
    coefficients: Iterable[tuple[int, int]] | None = None,
    banding: Banding | None = None,
    skip_short: bool = False,
) -> Profile:
    """Build the clustering job's profile. The default similarity threshold is about 0.46."""
    return Profile(
        tokenizer=alnum_tokens,
        shingle_size=shingle_size,
        min_tokens=min_tokens,
        shingle_hash=hashing.sha1_signed,
        coefficients=_resolve_coefficients(
            coefficients, seeded.signed_coefficients, num_perm, seed
        ),
        reduction=minhash.signed_remainder,
        banding=banding or Banding.fixed(n_bands, band_width),
        skip_short=skip_short,
    )


def unsigned_profile(
    *,
    num_perm: int = 32,
    shingle_size: int = 2,
    n_bands: int = 16,
    seed: int = 0,
    coefficients: Iterable[tuple[int, int]] | None = None,
    shingle_hash: ColumnFunction = hashing.sha1_unsigned,
    banding: Banding | None = None,
    skip_short: bool = False,
) -> Profile:
    """Build the pair job's profile. The default similarity threshold is about 0.25."""
    return Profile(
        tokenizer=word_tokens,
        shingle_size=shingle_size,
        min_tokens=shingle_size,
        shingle_hash=shingle_hash,
        coefficients=_resolve_coefficients(
            coefficients, seeded.unsigned_coefficients, num_perm, seed
        ),
        reduction=minhash.unsigned_remainder,
        banding=banding or Banding.derived(num_perm, n_bands),
        skip_short=skip_short,
    )


def fast_profile(
    *, shingle_size: int = 3, n_bands: int = 8, band_width: int = 4, seed: int = 0
) -> Profile:
    """Build an xxHash64 profile for runs that do not need compatibility with existing signatures.

    Uses the clustering job's shingles. The default banding detects 98.5% of pairs at similarity 0.8
    and 0.08% at similarity 0.1. Short texts remain singletons.
    """
    banding = Banding.fixed(n_bands, band_width)
    return Profile(
        tokenizer=alnum_tokens,
        shingle_size=shingle_size,
        min_tokens=shingle_size,
        shingle_hash=F.xxhash64,
        coefficients=seeded.wrapping_coefficients(banding.n_positions, seed),
        reduction=minhash.no_remainder,
        banding=banding,
        skip_short=True,
    )
