"""DataFrame operators that compose through fixed column names.

==========  ====================================================
documents   ``doc_id``, ``text``
signatures  ``doc_id``, ``signature``, ``is_short``
bands       ``doc_id``, ``band_idx``, ``band``
edges       ``src``, ``dst``
labels      ``doc_id``, ``component`` (the cluster's smallest id)
==========  ====================================================

Ids are never null. They may be integers, strings or structs of those types, and follow Spark's
sort order.
"""
