"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal, session_settings, task_totals
from twinsift.llm import disclosure, queries
from twinsift.llm.identifiers import KINDS, find_identifiers
from twinsift.llm.sanitising import (
    RedactionPolicy,
    _ParsedText,
    find_personal_data,
    find_revealing_terms,
    sanitise,
)
from twinsift.llm.words import PUNCTUATION, WORD_PATTERN

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_identifiers_reference(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, m) for kind in KINDS for m in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    return sorted(
        ((k, *m.span()) for k, m in matches if is_valid(k, m[0])),
        key=lambda span: span[1],
    )


def brute_force_added_spans(texts: list[str]) -> list[list[tuple]]:
    """Compute expected spans by scoring every term-entity pair, reusing only the production parser."""
    docs = [_ParsedText(text, RedactionPolicy()) for text in texts]
    cooccurrences = defaultdict(list)
    term_counts = Counter(
        term for doc in docs for term in doc.terms.distinct.to_pylist()
    )
    entity_counts = Counter(entity for doc in docs for entity in doc.entities())
    for doc_id, doc in enumerate(docs):
        if doc.mentions:
            min_hash = doc.terms.windows(5)[1].view("int64").min()
            terms = doc.free_terms()
            for entity in doc.entities():
                for term, is_specific in terms:
                    cooccurrences[term, entity].append((doc_id, min_hash, is_specific))
    max_scores = defaultdict(float)
    for (term, entity), occurrences in cooccurrences.items():
        doc_ids, min_hashes, specific_flags = zip(*occurrences)
        support = len(doc_ids) ** 2 / sum(n * n for n in Counter(min_hashes).values())
        n_duplicates = len(doc_ids) - support
        prior = (entity_counts[entity] - n_duplicates) / (len(texts) - n_duplicates)
        score = math.log(
            support / (term_counts[term] - n_duplicates) / prior
        ) / -math.log(prior)
        score /= 1 if any(specific_flags) or support >= 1.5 else 2
        for doc_id in [None] if support >= 3 else doc_ids:
            max_scores[doc_id, term] = max(max_scores[doc_id, term], score)

    def iter_spans(doc_id: int, doc: _ParsedText):
        for word in re.finditer(WORD_PATTERN, doc.text):
            term = word[0].strip(PUNCTUATION)
            start = word.start() + word[0].index(term)
            end = start + len(term)
            term_score = max(
                max_scores.get((scope, term.lower()), 0) for scope in (doc_id, None)
            )
            if term_score >= 0.9 and not any(
                m.start < end and start < m.end for m in doc.mentions
            ):
                yield "removed" if term_score >= 0.95 else "generalised", start, end

    return [list(iter_spans(*entry)) for entry in enumerate(docs)]


def make_staff_lists(n_people: int) -> list[str]:
    rng = random.Random(0)
    people = [
        f"Kin{i // 3} Name{i} user{i}@example.org z{'x' * (i % 9)}"
        for i in range(n_people)
    ]
    staff_lists = [" ".join(rng.sample(people, n_people // 3)) for _ in range(16)]
    return staff_lists + [generate_text(seed, 5) for seed in range(100)]


def corpus() -> list[tuple]:
    """Build a corpus where "Zorbla" always co-occurs with an email address and "quux" usually does.

    "server" co-occurs with an IP address only in duplicate documents.
    """
    template = "{} Write to (Zorbla), quux at {} today. {}"
    addresses = [
        "zq@example.org",
        "ZQ@example.org",
        "zq@example.org",
        "<zq@example.org>",
    ]
    texts = [
        template.format(generate_text(n, 60), a, generate_text(50 + n, 60))
        for n, a in enumerate(addresses)
    ]
    texts += [f"Ask Quux. {generate_text(9, 30)}"]
    texts += ["Server 10.0.0.1 today"] * 6 + ["A server"]
    texts += [f"write at today {generate_text(seed, 40)}" for seed in range(100, 188)]
    return list(enumerate(texts))


PARTS = [
    *"a@._-+ (0é٣",
    "x@y.z",
    "1.2",
    ".255",
    ".0256",
    "4111 1111",
    "-1111-1111",
    "+1 555 0000",
]


@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
@settings(database=None, deadline=None, max_examples=1500)
def test_find_identifiers_matches_reference_regexes(text):
    assert find_identifiers(text) == find_identifiers_reference(text)


def test_find_identifiers_scans_long_runs_in_linear_time():
    text = f"{'a' * 500_000} @ {'1' * 500_000} {'0' * 5000}1.2.3.4"
    assert find_identifiers(text) == [("ip", 1_000_004, len(text))]


def test_disclosure_scores_match_cooccurrence_counts(spark):
    quux_score = math.log(100 * 4 / (5 * 4)) / math.log(100 / 4)
    expected = [("zorbla", 1.0, 1.0), ("quux", quux_score, quux_score)]
    assert_rows_equal(find_revealing_terms(documents(spark, corpus())), expected)


def test_revealing_terms_are_removed_or_generalised(spark, any_scale):
    docs_df = documents(spark, corpus())
    replacements = {
        "(?i)zq@example.org": "[EMAIL]",
        "Zorbla": "",
        "quux": "[TERM]",
        "Quux": "[NAME]",
        "10.0.0.1": "[IP]",
    }
    expected = corpus()
    for pattern, replacement in replacements.items():
        expected = [
            (doc_id, re.sub(pattern, replacement, text)) for doc_id, text in expected
        ]
    result_df = sanitise(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows_equal(result_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("n_close", [0, 2])
def test_redacts_byline_linked_to_email_in_distant_footer(spark, n_close):
    bodies = [generate_text(n, 5 if n < n_close else 400) for n in range(10)]
    texts = [f"Zorbla {body} zq@example.org" for body in bodies]
    filler_texts = [generate_text(seed, 60) for seed in range(100, 190)]
    result_df = sanitise(documents(spark, enumerate(texts + filler_texts))).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        result_df,
        list(enumerate([f" {body} [EMAIL]" for body in bodies] + filler_texts)),
    )


def test_prunes_only_terms_too_frequent_to_reach_threshold(spark):
    # The address is in 4 of 100 documents, so a co-occurring term found in 20 scores 0.5.
    texts = [f"quux fenwick {generate_text(n, 200)} zq@example.org" for n in range(4)]
    texts += (
        ["quux fenwick"] * 16
        + ["fenwick"]
        + [generate_text(seed, 60) for seed in range(100, 179)]
    )
    terms_df = find_revealing_terms(
        documents(spark, enumerate(texts)), RedactionPolicy(generalise_from=0.499)
    )
    assert_rows_equal(
        terms_df.filter("term IN ('quux', 'fenwick')"), [("quux", 0.5, 0.5)]
    )


def test_shuffle_size_scales_linearly_for_duplicate_address_lists(spark, tmp_path):
    def measure_shuffle_bytes(n: int) -> int:
        text = " ".join(f"Name{i} user{i}@example.org" for i in range(n))
        docs_df = documents(
            spark,
            enumerate([text, text, *(generate_text(seed, 5) for seed in range(20))]),
        )
        with task_totals(spark, tmp_path) as metrics:
            assert find_revealing_terms(docs_df).count() == n
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(2000) < 5 * measure_shuffle_bytes(500)


@pytest.mark.parametrize("directory_entities", [16, 1000], ids=["tiles", "pairs"])
def test_overlapping_list_spans_match_brute_force(
    spark, monkeypatch, directory_entities
):
    monkeypatch.setattr(disclosure, "_TILE_SIDE", 7)
    texts = make_staff_lists(60)
    texts += [
        texts[0],
        texts[0],
        "Ask Name7.",
        "Name3 or Wobbet: user3@example.org, 10.0.0.1",
    ]
    with session_settings(
        spark, {disclosure.DIRECTORY_ENTITIES.key: directory_entities}
    ):
        rows = sorted(find_personal_data(documents(spark, enumerate(texts))).collect())
    added_spans = [
        [span for span in row.spans if span.kind not in KINDS] for row in rows
    ]
    assert added_spans == brute_force_added_spans(texts)


def test_shuffle_size_scales_linearly_for_overlapping_lists(spark, tmp_path):
    def measure_shuffle_bytes(n_people: int) -> int:
        docs_df = documents(spark, enumerate(make_staff_lists(n_people)))
        with task_totals(spark, tmp_path) as metrics:
            assert find_revealing_terms(docs_df).count() > n_people
        return metrics["bytes_shuffled"]

    assert measure_shuffle_bytes(1200) < 2.5 * measure_shuffle_bytes(600)


def test_duplicate_documents_do_not_change_redaction(spark):
    text = f"{generate_text(0, 200)} by Zorbla zq@example.org"
    filler_texts = [generate_text(n, 30) for n in range(1, 40)]
    for n_copies in (1, 3):
        result_df = sanitise(
            documents(spark, enumerate([text] * n_copies + filler_texts))
        )
        texts_df = result_df.filter(f"doc_id < {n_copies}").select("text")
        assert_rows_equal(
            texts_df, [(f"{generate_text(0, 200)} by  [EMAIL]",)] * n_copies
        )


def test_removes_unique_names_but_keeps_rare_words_when_address_occurs_once(
    spark, any_scale
):
    cases = {
        "Zorbla Quux sells glimpox. Ask zq@example.org": "  sells glimpox. Ask [EMAIL]",
        "Snarfing helps. Ask Dr. Fenwick at 10.0.0.1": "Snarfing helps. Ask Dr.  at [IP]",
        "Vexlo <v@example.org>, account 77-4312": " <[EMAIL]>, account ",
        "Ask Plimb at desk@example.org": "Ask  at [EMAIL]",
        "Ask at desk@example.org": "Ask at [EMAIL]",
        "Ask Wobbet": "Ask Wobbet",
    }
    filler_texts = [
        f"Ask Dr. Who at account {generate_text(seed, 20)}" for seed in range(50)
    ]
    result_df = sanitise(documents(spark, enumerate([*cases, *filler_texts]))).select(
        "doc_id", "text"
    )
    assert_rows_equal(result_df, list(enumerate([*cases.values(), *filler_texts])))


def test_smooths_score_of_generic_term_seen_once(spark):
    texts = [
        "glimpox Zorbla zq@example.org",
        *(generate_text(seed, 20) for seed in range(20)),
    ]
    terms_df = find_revealing_terms(
        documents(spark, enumerate(texts)), RedactionPolicy(generalise_from=0.4)
    )
    assert_rows_equal(terms_df, [("zorbla", 1.0, None), ("glimpox", 0.5, None)])


def test_applies_custom_protected_and_broader_terms(spark):
    texts = [f"{generate_text(n, 40)} Glimpox, needs fenwick." for n in range(4)] + [
        "More fenwick!"
    ]
    texts += [f"needs {generate_text(seed, 40)}" for seed in range(100, 150)]
    policy = RedactionPolicy(
        protected_terms=("glimpox",), broader_terms={"fenwick": "medicine"}
    )
    rows = sorted(
        find_personal_data(documents(spark, enumerate(texts)), policy).collect()
    )
    assert rows[0].text == f"{generate_text(0, 40)} [PROTECTED], needs medicine."
    assert rows[4] == (4, "More medicine!", [("generalised", 5, 12)])


def test_handles_edge_case_rows_and_overlapping_identifiers(spark):
    text = "\U0001f600 +378282246310005, 1.2.3.4@example.org"
    result = find_personal_data(
        documents(spark, [*edge_case_rows(), (99, text)])
    ).collect()
    spans = (("phone", 2, 18), ("card", 3, 18), ("email", 20, 39), ("ip", 20, 27))
    expected = [
        *((*row, ()) for row in edge_case_rows()),
        (99, "\U0001f600 [PHONE], [EMAIL]", spans),
    ]
    assert_rows_equal(
        [(row.doc_id, row.text, tuple(map(tuple, row.spans))) for row in result],
        expected,
    )


def test_handles_empty_input_and_entity_in_every_document(spark):
    assert sanitise(documents(spark, [])).isEmpty()
    shared_entity_rows = [
        (n, f"{generate_text(n, 30)} zorbla a@example.org") for n in range(5)
    ]
    assert find_revealing_terms(documents(spark, shared_entity_rows)).isEmpty()


def test_sample_spans_match_reference(spark, sample_dir, sample_documents):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(sample_documents)
    added_spans_per_doc = brute_force_added_spans(
        [document["text"] for document in sample_documents]
    )
    for document, added_spans in zip(sample_documents, added_spans_per_doc):
        row, spans = rows_by_id[document["doc_id"]], find_identifiers_reference(
            document["text"]
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span.startswith(KINDS)
        ] == formatted_spans
        term_spans = [
            span for span in row.spans.split(",") if span and not span.startswith(KINDS)
        ]
        assert term_spans == [":".join(map(str, span)) for span in added_spans]
        assert spans or not row.spans
