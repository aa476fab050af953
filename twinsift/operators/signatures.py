"""Compute MinHash signatures and LSH band rows. Both are narrow and support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.evaluation import with_optimizer_barrier
from twinsift.operators.documents import non_text_columns
from twinsift.operators.skew import ensure_parallelism
from twinsift.profiles import Profile
from twinsift.storage.scratch import materialize


def compute_signatures(
    documents: DataFrame, profile: Profile, keep_text: bool = False, packed: bool = True
) -> DataFrame:
    """Replace ``text`` with ``signature`` and ``is_short``, passing other columns through.

    With ``packed=False`` the signature is a numeric array, intended for display only.
    """
    passthrough_columns = non_text_columns(documents)
    hashed = ensure_parallelism(documents, passthrough_columns).select(
        "*", with_optimizer_barrier(hashes=profile.hashes(F.col("text")))
    )
    with_minhash = hashed.withColumn(
        "minhash", profile.minhash(F.col("hashes"), packed)
    )
    return with_minhash.select(
        *(documents.columns if keep_text else passthrough_columns), "minhash.*"
    )


def stored_signatures(
    documents: DataFrame, profile: Profile, keep_text: bool = False
) -> DataFrame:
    """Materialize signatures for reuse, since computing them dominates a job's cost."""
    return materialize(compute_signatures(documents, profile, keep_text), "signatures")


def filter_matchable(signatures: DataFrame, profile: Profile) -> DataFrame:
    """Return the rows eligible for matching, excluding short texts if ``skip_short`` is set."""
    return signatures.filter("NOT is_short") if profile.skip_short else signatures


def band_rows(signatures: DataFrame, profile: Profile) -> DataFrame:
    """Explode signatures into one row per band, with a zero-based ``band_idx`` and ``band`` key."""
    signatures = filter_matchable(signatures, profile)
    passthrough_columns = [
        name for name in signatures.columns if name not in ("signature", "is_short")
    ]
    bands = profile.banding.bands(F.col("signature"))
    return signatures.select(
        *passthrough_columns, F.posexplode(bands).alias("band_idx", "band")
    )
