"""Information-theoretic sanitisation of personal data.

Masking an identifier is not enough if a co-occurring term, such as a rare name, reveals the same
entity. Following Sánchez and Batet (*C-sanitized*, 2016), a term ``t`` discloses the fraction

    PMI(c; t) / IC(c)  =  log(p(c | t) / p(c)) / -log p(c)

of the information in a protected entity ``c``, with probabilities estimated over the whole corpus.
Co-occurrence is counted per document, regardless of distance. Terms with a high disclosure score
are generalised, and those with near-total disclosure are removed. This applies:

- in documents that mention the entity, even if there is only one;
- in all documents, once enough independent documents support the association.

Duplicates add no support. Documents containing both the term and the entity are grouped by minimum
shingle hash, and groups of sizes ``n`` have an effective count of ``sum(n)**2 / sum(n**2)``: about
1 for a cluster of duplicates, and the actual count for independent documents. The same words are
therefore redacted from a page no matter how often it is duplicated.

When the pair occurs on only one page, counts cannot distinguish a unique name from any other rare
word, so word shape is used as a prior. Names and numbers keep their score. For other words,
``p(c | t)`` is smoothed to its geometric mean with ``p(c)``, which halves the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from twinsift.llm.blocks import row_blocks
from twinsift.llm.disclosure import ScoringParams, disclosures, distinct_mentions
from twinsift.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalise_entity,
    find_identifiers,
)
from twinsift.llm.scratch import sparing_disk
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.words import PUNCTUATION, WORD_PATTERN, EncodedWords
from twinsift.operators.skew import lookup_join, ensure_parallelism
from twinsift.storage.scratch import materialize, materialize_and_count

GENERALISED = "generalised"
REMOVED = "removed"
PROTECTED = "protected"

_FINGERPRINT_WIDTH = 5

_SENTENCE_END = re.compile("[.!?…。！？]")
_TITLES = frozenset("dr dra hr fr mlle mme mr mrs ms mx prof sr sra srta".split())

_TERM_TYPE = pa.struct({"term": pa.string(), "is_specific": pa.bool_()})
_CONTEXT_TYPE = pa.struct(
    {
        "doc_key": pa.int64(),
        "witness": pa.int64(),
        "entities": pa.list_(pa.binary()),
        "terms": pa.list_(_TERM_TYPE),
    }
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected entities and the disclosure thresholds for redacting related terms.

    Each lower-case entry in ``protected_terms`` is treated as an entity, in addition to detected
    identifiers. Once a term co-occurs with an entity in ``min_support`` independent documents, it
    is scored in all other documents too. A term is generalised to its entry in ``broader_terms``,
    falling back to ``[NUMBER]``, ``[NAME]`` or ``[TERM]`` based on its word shape.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.95
    min_support: float = 3.0
    protected_terms: tuple[str, ...] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not 0 < self.generalise_from <= self.remove_from:
            raise ValueError("a policy needs 0 < generalise_from <= remove_from")

    def replacement(self, kind: str, value: str) -> str:
        """Return the replacement text for a span with the given kind and value."""
        if kind != GENERALISED:
            return "" if kind == REMOVED else f"[{kind.upper()}]"
        placeholder = (
            "[NUMBER]"
            if value[0].isdigit()
            else "[NAME]" if value[0].isupper() else "[TERM]"
        )
        return self.broader_terms.get(value.lower(), placeholder)


class _ParsedText:
    """A tokenised text with its term offsets and ``mentions`` of protected entities."""

    def __init__(self, text: str, policy: RedactionPolicy) -> None:
        self.text = text
        self.terms = EncodedWords.of(pa.array([text])).terms()
        positions = [
            (
                match.end() - len(match[0].lstrip(PUNCTUATION)),
                len(match[0].strip(PUNCTUATION)),
            )
            for match in re.finditer(WORD_PATTERN, text)
        ]
        self._starts, lengths = np.array(positions, np.int64).reshape(-1, 2).T
        self._ends = self._starts + lengths
        self._is_free = lengths > 0
        self.mentions: list[Span] = []
        self._mention(find_identifiers(text))
        is_protected = pc.is_in(
            self.terms.distinct, pa.array(policy.protected_terms, pa.string())
        )
        self._mention(
            self.spans_of(PROTECTED, is_protected.to_numpy(zero_copy_only=False))
        )

    def _words_under(self, span: Span) -> tuple[int, int]:
        first = np.searchsorted(self._ends, span.start, "right")
        return first, np.searchsorted(self._starts, span.end)

    def _mention(self, spans: list[Span]) -> None:
        self.mentions += spans
        for span in spans:
            self._is_free[slice(*self._words_under(span))] = False

    def spans_of(self, kind: str, term_mask: np.ndarray) -> list[Span]:
        """Return spans of the distinct terms selected by ``term_mask``, excluding mentions."""
        is_match = term_mask[self.terms.codes] & self._is_free
        ranges = zip(self._starts[is_match].tolist(), self._ends[is_match].tolist())
        return [Span(kind, start, end) for start, end in ranges]

    def entities(self) -> list[bytes]:
        """Return the hash of each distinct entity mentioned in the text."""
        normalised = {normalise_entity(span, self.text) for span in self.mentions}
        return [xxhash.xxh3_128_digest(entity.encode()) for entity in normalised]

    def _is_specific(self) -> np.ndarray:
        """Return a mask of the words that contain a digit or are capitalised like a name.

        A capitalised word at the start of a sentence counts as a name only if another capitalised
        word or a mention follows. A full stop after an initial or title is not a sentence boundary.
        """
        word_indices = np.flatnonzero(self._ends > self._starts)
        starts = self._starts[word_indices].tolist()
        ends = self._ends[word_indices].tolist()
        words = [self.text[start:end] for start, end in zip(starts, ends)]
        is_capitalised = np.array([word[0].isupper() for word in words], bool)
        is_abbreviation = np.array(
            [len(word) == 1 or word.lower() in _TITLES for word in words], bool
        )
        gaps = zip(ends, starts[1:])
        same_sentence = np.array(
            [not _SENTENCE_END.search(self.text, *gap) for gap in gaps], bool
        )
        same_sentence |= (is_capitalised & is_abbreviation)[:-1]
        precedes_entity = (
            same_sentence & (is_capitalised | ~self._is_free[word_indices])[1:]
        )
        is_name = is_capitalised & (
            np.append(False, same_sentence) | np.append(precedes_entity, False)
        )
        has_digit = [
            not word.isalpha() and any(map(str.isdigit, word)) for word in words
        ]
        mask = np.zeros_like(self._is_free)
        mask[word_indices] = is_name | np.array(has_digit, bool)
        return mask

    def free_terms(self) -> list[tuple[str, bool]]:
        """Return the distinct terms outside mentions, flagging any used as a name or number."""
        codes = np.unique(self.terms.codes[self._is_free])
        is_specific = np.isin(
            codes, self.terms.codes[self._is_free & self._is_specific()]
        )
        return list(
            zip(self.terms.distinct.take(codes).to_pylist(), is_specific.tolist())
        )


def _may_contain_entities(texts: pa.Array, policy: RedactionPolicy) -> list[bool]:
    """Flag the texts that contain an entity, since only those need word offsets computed."""
    has_entity = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    has_entity[has_entity] = [
        bool(find_identifiers(text)) for text in texts.filter(has_entity).to_pylist()
    ]
    if policy.protected_terms:
        term_counts = (
            EncodedWords.of(texts).terms().histograms(pa.array(policy.protected_terms))
        )
        has_entity |= term_counts[:, :-1].any(axis=1)
    return has_entity.tolist()


def _extract_contexts(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Extract a ``witness`` fingerprint, ``entities`` and ``terms`` from each text with an entity.

    Entities are stored only as hashes.
    """
    broadcast_policy = broadcast_value(texts.sparkSession, policy)

    def build_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_texts in row_blocks(batches):
            contexts = []
            for row in block.filter(
                _may_contain_entities(block_texts, broadcast_policy.value)
            ).to_pylist():
                parsed = _ParsedText(row["text"], broadcast_policy.value)
                fingerprint = (
                    parsed.terms.windows(_FINGERPRINT_WIDTH)[1].view(np.int64).min()
                )
                contexts.append(
                    (
                        row["doc_key"],
                        fingerprint,
                        parsed.entities(),
                        parsed.free_terms(),
                    )
                )
            yield pa.RecordBatch.from_struct_array(pa.array(contexts, _CONTEXT_TYPE))

    return texts.mapInArrow(build_contexts, from_arrow_type(_CONTEXT_TYPE))


def _extract_term_keys(df: DataFrame) -> DataFrame:
    """Return one row per ``doc_key`` and distinct term, with the term hashed as ``term_key``."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in row_blocks(batches):
            terms = EncodedWords.of(texts).terms().once_per_text()
            doc_keys = block["doc_key"].take(terms.owners)
            yield pa.record_batch(
                {"doc_key": doc_keys, "term_key": terms.keys()[terms.codes]}
            )

    return df.mapInArrow(explode_terms, "doc_key bigint, term_key bigint")


def _keyed_texts(documents: DataFrame) -> DataFrame:
    return ensure_parallelism(documents, ["doc_id"]).select(
        F.xxhash64("doc_id").alias("doc_key"), "text"
    )


def _score_disclosures(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Score each sufficiently rare term against the entities it co-occurs with."""
    texts = _keyed_texts(documents)
    params = ScoringParams(
        documents.count(), policy.generalise_from, policy.min_support
    )
    contexts = _extract_contexts(texts, policy).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    contexts = materialize(contexts, "contexts")
    mentions = materialize(distinct_mentions(contexts, params.n_docs), "mentions")
    max_mentions = mentions.agg(F.max("n_entity")).first()[0] or 1
    frequencies = (
        _extract_term_keys(texts).groupBy("term_key").agg(F.count("*").alias("n_term"))
    )
    frequencies = frequencies.where(params.may_disclose(F.lit(max_mentions)))
    terms = contexts.select("row_no", "witness", F.inline("terms"))
    terms = terms.withColumn("term_key", F.xxhash64("term"))
    rare_terms = lookup_join(terms, frequencies, ["term_key"], salt_by=["row_no"]).drop(
        "term_key"
    )
    return disclosures(
        materialize(rare_terms, "rare-terms", compression="zstd"), mentions, params
    )


def find_revealing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each revealing ``term`` with its maximum ``beside_entity`` and ``anywhere`` scores.

    ``anywhere`` is null when too few independent documents support it. An entity mentioned in every
    document carries no information, so no term discloses it.
    """
    max_scores = (F.max(name).alias(name) for name in ("beside_entity", "anywhere"))
    return _score_disclosures(documents, policy).groupBy("term").agg(*max_scores)


def _find_term_matches(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return document-level and corpus-wide ``disclosure`` by ``doc_key`` and ``term_key``."""
    scores = _score_disclosures(documents, policy).withColumn(
        "term_key", F.xxhash64("term")
    )
    doc_scores = scores.selectExpr("doc_key", "term_key", "beside_entity AS disclosure")
    supported = scores.where("anywhere IS NOT NULL").groupBy("term_key")
    corpus_scores = supported.agg(F.max("anywhere").alias("disclosure"))
    corpus_scores, n_terms = materialize_and_count(corpus_scores, "supported-terms")
    if not n_terms:
        return doc_scores
    all_terms = _extract_term_keys(_keyed_texts(documents))
    return doc_scores.unionByName(
        lookup_join(all_terms, corpus_scores, ["term_key"], table_rows=n_terms)
    )


def _sanitise_text(
    content: str, term_scores: dict[int, float], policy: RedactionPolicy
) -> tuple[str, list]:
    parsed = _ParsedText(content, policy)
    scores = np.array(
        [term_scores.get(key, 0.0) for key in parsed.terms.keys().tolist()]
    )
    should_remove = scores >= policy.remove_from
    spans = parsed.mentions + parsed.spans_of(REMOVED, should_remove)
    spans += parsed.spans_of(
        GENERALISED, (scores >= policy.generalise_from) & ~should_remove
    )
    spans.sort(key=lambda span: span.start)
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [
                content[cursor:start],
                policy.replacement(kind, content[start:end]),
            ]
        cursor = max(cursor, end)
    return "".join([*parts, content[cursor:]]), spans


def _with_redaction_results(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each input ``row`` with its redaction ``result``.

    Texts are shuffled only when a very large number of them contain a revealing term.
    """
    broadcast_policy = broadcast_value(documents.sparkSession, policy)
    with sparing_disk(documents.sparkSession):
        hits, n_hits = materialize_and_count(
            _find_term_matches(documents, policy), "term-hits"
        )
    hits_by_doc = hits.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(F.struct("disclosure", "term_key"))).alias("hits")
    )

    def redact_row(row: dict, has_mention: bool) -> tuple:
        term_scores = {hit["term_key"]: hit["disclosure"] for hit in row["hits"] or ()}
        if row["text"] and (term_scores or has_mention):
            return _sanitise_text(row["text"], term_scores, broadcast_policy.value)
        return row["text"], []

    def redact_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for block, texts in row_blocks(
            pa.record_batch([*columns], ["text", "hits"]) for columns in batches
        ):
            results = map(
                redact_row,
                block.to_pylist(),
                _may_contain_entities(texts, broadcast_policy.value),
            )
            yield pa.array(results, _RESULT_TYPE)

    keyed_docs = ensure_parallelism(documents, ["doc_id"]).select(
        F.xxhash64("doc_id").alias("doc_key"), F.struct("*").alias("row")
    )
    joined = lookup_join(
        keyed_docs,
        hits_by_doc,
        ["doc_key"],
        "left",
        table_rows=n_hits,
        salt_by=["row.text"],
    )
    redact_udf = F.arrow_udf(
        redact_batches, from_arrow_type(_RESULT_TYPE)
    ).asNondeterministic()
    return joined.select("row", redact_udf("row.text", "hits").alias("result"))


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id``, the full sanitised ``text`` and ``spans`` per row, including duplicates.

    Each span has a ``kind`` and ``start`` and ``end`` code point offsets into the original text.
    Spans are sorted by start. Only identifier spans can overlap, in which case a single placeholder
    replaces them all. Null text stays null and has no spans, text without spans is unchanged, other
    columns are ignored, and empty input returns no rows.
    """
    return _with_redaction_results(documents, policy).select("row.doc_id", "result.*")


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Sanitise ``text`` as in :func:`find_personal_data`, keeping all rows and columns."""
    sanitised_row = F.col("row").withField("text", F.col("result.text"))
    return (
        _with_redaction_results(documents, policy)
        .select(sanitised_row.alias("row"))
        .select("row.*")
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
