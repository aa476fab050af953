"""Mitigate two weaknesses of single-pass clustering: transitive chaining and false negatives."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.functions.minhash import slice_signature
from twinsift.operators.components import filter_non_roots
from twinsift.operators.representatives import assign_representatives
from twinsift.operators.signatures import band_rows, stored_signatures
from twinsift.operators.skew import lookup_join
from twinsift.plans.clustering import label_signatures
from twinsift.profiles import Profile, signed_profile
from twinsift.storage.filesystem import require_absent
from twinsift.storage.scratch import materialize, materialize_and_count


def select_representatives(
    documents: DataFrame,
    profile: Profile,
    output_path: str,
    max_rounds: int | None = None,
) -> DataFrame:
    """Deduplicate greedily in ascending id order and write the kept rows to Parquet unchanged.

    Keeping only cluster roots would also drop texts that match the root only transitively. Here
    every dropped document shares a band with a representative, and no two representatives do.
    Returns each ``doc_id`` with a ``kept`` flag and a ``kept_id``: its own id if kept, otherwise
    the smallest id among its matching representatives.
    """
    require_absent(documents.sparkSession, output_path)
    signatures = stored_signatures(documents.select("doc_id", "text"), profile)
    dropped = assign_representatives(
        band_rows(signatures, profile), profile.banding.n_bands, max_rounds
    )
    dropped, n_dropped = materialize_and_count(dropped, "stand-ins")
    dropped_ids = dropped.select("doc_id")
    representatives = lookup_join(
        documents, dropped_ids, ["doc_id"], "left_anti", table_rows=n_dropped
    )
    representatives.write.parquet(output_path)
    joined = lookup_join(
        signatures.select("doc_id"), dropped, ["doc_id"], "left", table_rows=n_dropped
    )
    return joined.selectExpr(
        "doc_id", "kept_id IS NULL AS kept", "nvl(kept_id, doc_id) AS kept_id"
    )


def _resolve_final_roots(passes: list[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve each pass's roots through the later passes. The last pass's roots are final."""
    resolved, n_resolved = passes[-1]
    for non_roots, n_non_roots in reversed(passes[:-1]):
        root_lookup = resolved.selectExpr("doc_id AS component", "component AS root")
        joined = lookup_join(
            non_roots, root_lookup, ["component"], "left", table_rows=n_resolved
        )
        relabelled = joined.selectExpr(
            "doc_id", "coalesce(root, component) AS component", "pass_no"
        )
        resolved = materialize(relabelled.unionByName(resolved), "traced")
        n_resolved = n_resolved + n_non_roots
    return resolved


def cluster_in_passes(
    documents: DataFrame,
    seeds: Sequence[int],
    profile_factory: Callable[..., Profile] = signed_profile,
    max_rounds: int | None = None,
) -> DataFrame:
    """Run one clustering pass per seed, each on the previous pass's roots and unmatched documents.

    Each pass uses ``profile_factory(seed=...)``, so it can find pairs that earlier passes missed by
    chance. Returns each ``doc_id`` with its final root as ``component`` and the 1-based ``pass_no``
    in which it became a non-root, or null. Texts are read and hashed once for all seeds.
    """
    if not seeds:
        raise ValueError("at least one seed is needed")
    profiles = [profile_factory(seed=seed) for seed in seeds]
    combined_profile = replace(
        profiles[0], coefficients=sum((p.coefficients for p in profiles), ())
    )
    signatures = remaining = stored_signatures(
        documents.select("doc_id", "text"), combined_profile
    )
    passes = []
    for pass_no, profile in enumerate(profiles, 1):
        pass_signature = slice_signature(
            F.col("signature"), (pass_no - 1) * profile.num_perm, profile.num_perm
        )
        labels = label_signatures(
            remaining.withColumn("signature", pass_signature), profile, max_rounds
        )
        non_roots = filter_non_roots(labels).withColumn(
            "pass_no", F.lit(pass_no).cast("bigint")
        )
        non_roots, n_non_roots = materialize_and_count(non_roots, "non-roots")
        passes.append((non_roots, n_non_roots))
        if pass_no < len(profiles):
            next_input = lookup_join(
                remaining, non_roots, ["doc_id"], "left_anti", table_rows=n_non_roots
            )
            remaining = materialize(next_input, "survivors")
    joined = signatures.select("doc_id").join(
        _resolve_final_roots(passes), "doc_id", "left"
    )
    return joined.selectExpr(
        "doc_id", "pass_no", "coalesce(component, doc_id) AS component"
    )
