"""Streaming jobs that process a feed of document deliveries.

A delivery has a ``delivery_id``, the ``doc_id`` and full ``text`` of a new or updated document,
and ``fetched_at`` and ``received_at`` timestamps. It may arrive late and more than once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.operators.buckets import BUCKET_KEYS, smallest_members
from twinsift.operators.signatures import band_rows, compute_signatures
from twinsift.operators.skew import (
    lookup_join,
    semi_join,
    materialize_for_skew_scan,
    with_previous,
)
from twinsift.plans.incremental import VERSION_COLUMNS, current_versions
from twinsift.profiles import Profile
from twinsift.storage.batch_table import keep_max_by_key, sum_by_key
from twinsift.storage.commits import commit_once, list_commits, fingerprint
from twinsift.storage.filesystem import escape_glob
from twinsift.streaming.job import StreamJob, read_parquet_stream
from twinsift.streaming.state import (
    get_first_seen_rows,
    track_bucket_state,
    signature_buckets,
    get_touched_buckets,
)

_MICROSECOND = timedelta(microseconds=1)
_DAY_MICROS = timedelta(days=1) // _MICROSECOND


class SignatureTable(StreamJob):
    """Maintains the signature of each document's current version."""

    def __init__(self, spark: SparkSession, folder: str, profile: Profile) -> None:
        super().__init__(spark, folder, profile.describe())
        self._profile = profile
        schema = "doc_id bigint, delivery_id bigint, fetched_at timestamp_ltz, signature binary"
        self.signatures = self._table("signatures", schema, current_versions)

    def result(self) -> DataFrame:
        """Return the current ``signature`` and version columns for each document."""
        return self.signatures.read()

    def _updates(self, stream: DataFrame) -> DataFrame:
        return compute_signatures(
            stream.select("doc_id", "text", *VERSION_COLUMNS), self._profile
        )

    def _apply(self, updates: DataFrame, n_updates: int, batch_no: int) -> None:
        self.signatures.commit(batch_no, current_versions(updates))


def _compute_delivery_signatures(stream: DataFrame, profile: Profile) -> DataFrame:
    """Replace each delivery's text with a signature and its timestamps with epoch microseconds.

    Epoch differences are independent of the session time zone, and Parquet keeps statistics for
    these columns.
    """
    time_columns = (
        F.unix_micros(f"{name}_at").alias(name) for name in ("fetched", "received")
    )
    return compute_signatures(
        stream.select("delivery_id", "doc_id", *time_columns, "text"), profile
    )


class CorpusMatches(StreamJob):
    """Matches each delivery to a corpus document in a shared bucket, excluding self-matches.

    Corpus buckets are loaded into Spark's state store with the first batch and never reread. Two
    IDs per bucket are enough to find the smallest match, so hot buckets add no extra cost.

    The work directory is pinned to one corpus. Checking this scans the corpus text on every start,
    unless ``corpus_version`` is given, which must change whenever the corpus does.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile,
        corpus: DataFrame,
        corpus_version: str | None = None,
        settings: str = "",
    ) -> None:
        corpus = corpus.select("doc_id", "text")
        settings += corpus_version or fingerprint(corpus)
        super().__init__(spark, folder, profile.describe() + settings)
        self._profile = profile

        def build_corpus_buckets() -> DataFrame:
            members = smallest_members(
                band_rows(compute_signatures(corpus, profile), profile), BUCKET_KEYS, 2
            )
            return members.groupBy(*BUCKET_KEYS).agg(
                F.collect_list("doc_id").alias("value")
            )

        self._bucket_schema = commit_once(
            spark, folder, "buckets", build_corpus_buckets
        ).schema.toDDL()
        schema = "delivery_id bigint, doc_id bigint, match_id bigint, n_bands bigint"
        self.matches = self._table("matches", schema)

    def result(self) -> DataFrame:
        """Return each delivery's lowest ``match_id`` (or null) and matching band count, ``n_bands``."""
        return self.matches.read()

    def _updates(self, stream: DataFrame) -> DataFrame:
        path = escape_glob(list_commits(self._spark, self._folder)["buckets"])
        corpus_buckets = read_parquet_stream(self._spark, path, self._bucket_schema)
        signatures = _compute_delivery_signatures(stream, self._profile)
        return track_bucket_state(
            signatures, signature_buckets(self._profile), F.lit(None), corpus_buckets
        )

    def _apply(self, updates: DataFrame, n_updates: int, batch_no: int) -> None:
        new_deliveries = get_first_seen_rows(updates, batch_no).drop(
            "fetched", "received"
        )
        members = get_touched_buckets(updates).select(
            *BUCKET_KEYS, F.explode("value").alias("match_id")
        )
        band_matches = lookup_join(
            band_rows(new_deliveries, self._profile),
            members,
            BUCKET_KEYS,
            table_rows=2 * n_updates,
        )
        band_matches = band_matches.filter("match_id != doc_id")
        matches = (
            band_matches.unionByName(
                new_deliveries.select("delivery_id", "doc_id"), allowMissingColumns=True
            )
            .groupBy("delivery_id", "doc_id")
            .agg(
                F.min("match_id").alias("match_id"),
                F.size(F.collect_set("band_idx")).alias("n_bands"),
            )
        )
        self.matches.commit(batch_no, matches)


class DailyDuplicates(CorpusMatches):
    """Counts late, short and corpus-matched deliveries per UTC fetch date."""

    _COUNTS = ["n_deliveries", "n_late", "n_short", "n_matched"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile,
        corpus: DataFrame,
        late_after: timedelta = timedelta(hours=1),
        corpus_version: str | None = None,
    ) -> None:
        super().__init__(
            spark, folder, profile, corpus, corpus_version, repr(late_after)
        )
        self._late_micros = late_after // _MICROSECOND
        schema = ", ".join(
            ["fetch_day date", *(f"{name} bigint" for name in self._COUNTS)]
        )
        self.days = self._table("days", schema, sum_by_key(["fetch_day"], self._COUNTS))

    def result(self) -> DataFrame:
        """Return the four delivery counts and the match rate for each ``fetch_day``."""
        return self.days.read().withColumn(
            "matched_share", F.expr("n_matched / n_deliveries")
        )

    def _apply(self, updates: DataFrame, n_updates: int, batch_no: int) -> None:
        super()._apply(updates, n_updates, batch_no)
        new_deliveries = get_first_seen_rows(updates, batch_no).join(
            self.matches.batch(batch_no), "delivery_id"
        )
        fetched = F.col("fetched")
        epoch_day = ((fetched - F.pmod(fetched, _DAY_MICROS)) / _DAY_MICROS).cast("int")
        is_late = F.col("received") - fetched > self._late_micros
        counts = new_deliveries.groupBy(
            F.date_from_unix_date(epoch_day).alias("fetch_day")
        ).agg(
            F.count("*").alias("n_deliveries"),
            F.count_if(is_late).alias("n_late"),
            F.count_if("is_short").alias("n_short"),
            F.count_if(F.expr("NOT is_short AND match_id IS NOT NULL")).alias(
                "n_matched"
            ),
        )
        self.days.commit(batch_no, counts)


class RecentRepeats(StreamJob):
    """Links each delivery to its latest predecessor in a shared bucket within a fetch-time window.

    Late data can only replace a predecessor with a more recent one, so the table keeps the latest
    found. Deliveries are deduplicated in Spark's state store, and each batch reads only the stored
    deliveries within one window of its fetch-time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile,
        window: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder, profile.describe() + repr(window))
        self._profile = profile
        self._window_micros = window // _MICROSECOND
        self.deliveries = self._table(
            "deliveries",
            "delivery_id bigint, doc_id bigint, fetched bigint, signature binary, is_short boolean",
        )
        self.repeats = self._table(
            "repeats",
            "delivery_id bigint, doc_id bigint, "
            "previous struct<fetched: bigint, delivery_id: bigint>",
            keep_max_by_key(["delivery_id"], ["previous"]),
        )

    def result(self) -> DataFrame:
        """Return each delivery with ``previous_id``, the earlier delivery it repeats, or null."""
        previous_id = F.col("previous.delivery_id").alias("previous_id")
        return self.repeats.read().select("delivery_id", "doc_id", previous_id)

    def _updates(self, stream: DataFrame) -> DataFrame:
        return _compute_delivery_signatures(stream, self._profile).dropDuplicates(
            ["delivery_id"]
        )

    def _apply(self, updates: DataFrame, n_updates: int, batch_no: int) -> None:
        self.deliveries.commit(batch_no, updates.sortWithinPartitions("fetched"))
        new_deliveries = self.deliveries.batch(batch_no)
        n_new, min_fetched, max_fetched = new_deliveries.agg(
            F.count("*"), F.min("fetched"), F.max("fetched")
        ).first()
        if not n_new:
            return
        in_window = F.col("fetched").between(
            min_fetched - self._window_micros, max_fetched + self._window_micros
        )
        new_bands = self._bands(new_deliveries, is_new=True)
        old_bands = self._bands(
            self.deliveries.read(before=batch_no).filter(in_window), is_new=False
        )
        matching_bands = semi_join(
            old_bands, new_bands, BUCKET_KEYS, n_new * self._profile.banding.n_bands
        )
        timeline = materialize_for_skew_scan(
            new_bands.union(matching_bands), "timeline"
        )

        gap_micros = F.col("place.fetched") - F.col("previous.fetched")
        predecessor = F.when(
            gap_micros <= self._window_micros, F.col("previous").dropFields("is_new")
        )
        changes = (
            with_previous(timeline, BUCKET_KEYS, "place", "previous")
            .filter("place.is_new OR previous.is_new")
            .select("place.delivery_id", "doc_id", predecessor.alias("previous"))
            .unionByName(
                new_deliveries.select("delivery_id", "doc_id"), allowMissingColumns=True
            )
            .groupBy("delivery_id", "doc_id")
            .agg(F.max("previous").alias("previous"))
        )
        self.repeats.commit(batch_no, changes)

    def _bands(self, deliveries: DataFrame, is_new: bool) -> DataFrame:
        sort_key = F.struct(
            "fetched", "delivery_id", F.lit(is_new).alias("is_new")
        ).alias("place")
        return band_rows(
            deliveries.select(sort_key, "doc_id", "signature", "is_short"),
            self._profile,
        )
