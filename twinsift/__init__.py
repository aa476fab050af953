"""Near-duplicate detection for large text corpora on Spark, using MinHash and LSH."""

import sys

from pyspark import cloudpickle

from twinsift.functions.banding import Banding
from twinsift.operators.components import UnfinishedComponents, component_labels
from twinsift.plans.clustering import (
    duplicate_clusters,
    duplicate_labels,
    duplicate_pairs,
)
from twinsift.plans.files import ResumableRun, cluster_files, keep_roots
from twinsift.plans.thinning import cluster_in_passes, select_representatives
from twinsift.profiles import Profile, fast_profile, signed_profile, unsigned_profile
from twinsift.storage.scratch import scratch_scope

__all__ = [
    "Banding",
    "Profile",
    "ResumableRun",
    "UnfinishedComponents",
    "cluster_files",
    "cluster_in_passes",
    "component_labels",
    "duplicate_clusters",
    "duplicate_labels",
    "duplicate_pairs",
    "fast_profile",
    "keep_roots",
    "scratch_scope",
    "select_representatives",
    "signed_profile",
    "unsigned_profile",
]

# Pickle the few task-side functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
