"""Byte-level BPE as a streaming transducer with bounded lookahead.

Appending to a text can change only its last few tokens, within a distance determined by the merge
list (Berglund and van der Merwe, *Formalizing BPE Tokenization*, 2023). The encoder buffers that
many bytes and emits everything before them, so its state does not grow with text or word length.
Token ids and decoded text match the output of the ``tokenizers`` library.
"""

from __future__ import annotations

import codecs
import heapq
import json
import struct
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from twinsift.llm.blocks import lengths_to_offsets, make_text_udf
from twinsift.llm.sharing import broadcast_value
from twinsift.llm.tokens import PACKED_ID_DTYPE, ids_array, ids_to_numpy, ids_type
from twinsift.operators.skew import ensure_parallelism

# Pretokenization pattern; L and N are letters and numbers. Merges never cross pretoken boundaries.
_PRETOKEN_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# A pretoken is final once this many characters follow it. The same number of its own trailing
# characters is enough to resume matching it.
_PRETOKEN_LOOKAHEAD = 2

# Bytes that vocabulary files store as is; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_CHUNK_SIZE = 8192
_SHORT_PRETOKEN_LENGTH = 32
_MAX_CACHED_PRETOKENS = 500_000


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return an upper bound on the number of trailing bytes whose tokenization may still change.

    Compare tokenizing the input so far with tokenizing any extension of it, rule by rule. Both runs
    agree to the left of a frontier that starts at the end of the input. The frontier moves only
    when a rule merges across it in just one run, and then by the left token's length. ``reach[t]``
    is the farthest the rules so far can have moved it with ``t`` on its right in either run.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        distance = max(reach.get(left, 0), len(left) + reach.get(right, 0))
        reach[left] = reach[left + right] = distance
    return max(reach.values(), default=0)


def _pretoken_pattern() -> regex.Pattern:
    """Compile the pretoken regex, excluding letters and numbers too new for ``tokenizers``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )

    def build_char_class(category: str) -> str:
        chars = "".join(regex.findall(f"{category}+", all_chars))
        unsupported = np.array(
            [*map(ord, Replace(Regex(f"{category}+"), "").normalize_str(chars))]
        )
        runs = (
            np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
            if len(unsupported)
            else []
        )
        ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        return (
            f"[[\\x00-\\xff&&{category}]||[{category}--[{ranges}]]]"
            if ranges
            else category
        )

    return regex.compile(
        _PRETOKEN_TEMPLATE.format(
            L=build_char_class(r"\p{L}"), N=build_char_class(r"\p{N}")
        ),
        regex.V1,
    )


class Vocabulary:
    """A byte-level BPE vocabulary: tokens, merges, special tokens and required ``lookahead``."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[str, int] | None = None,
    ) -> None:
        known_tokens = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError("each merge must make a new token from earlier ones")
            known_tokens.add(left + right)
        self.lookahead = sufficient_lookahead(merges)
        self.specials = dict(specials or {})
        self.pieces = _pretoken_pattern()
        self.spellings = {token_id: token for token, token_id in ids.items()}
        self.spellings.update(
            {token_id: text.encode() for text, token_id in self.specials.items()}
        )
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._products = [ids[left + right] for left, right in merges]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(model.get, options),
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        tokenizer_type = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        byte_decoder = dict(
            enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
        )
        specials = {token["content"]: token["id"] for token in added_tokens}

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in specials
        }
        return cls(
            ids, [(to_bytes(left), to_bytes(right)) for left, right in pairs], specials
        )

    def merge(self, window: bytes) -> list[int]:
        """Merge bytes into token ids, lowest rank first, breaking ties from left to right."""
        get_rank = self._ranks.get
        tokens = [*map(self._byte_ids.__getitem__, window), None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        ranks = enumerate(map(get_rank, pairwise(tokens)))
        heap = sorted((rank, pos) for pos, rank in ranks if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = self._products[rank], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            if (rank := get_rank((tokens[prev_pos[pos]], tokens[pos]))) is not None:
                heapq.heappush(heap, (rank, prev_pos[pos]))
            if (rank := get_rank((tokens[pos], tokens[next_pos[pos]]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _PretokenCache(dict):
    """A bounded cache of packed ids for complete pretokens. Only short pretokens are stored."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, pretoken: str) -> bytes:
        ids = _pack_ids(self._vocabulary.merge(pretoken.encode()))
        if (
            len(pretoken) <= _SHORT_PRETOKEN_LENGTH
            and len(self) < _MAX_CACHED_PRETOKENS
        ):
            self[pretoken] = ids
        return ids


class Encoder:
    """A streaming encoder from text to packed ids. Output is independent of chunk boundaries.

    Between chunks it buffers a possible special token prefix, the trailing characters of an
    incomplete pretoken, and a window of that pretoken's bytes of at most twice the lookahead.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._finished = _PretokenCache(vocabulary)
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = regex.compile("|".join(map(regex.escape, specials)) or "(?!)")
        self._special_lookahead = len(specials[0]) - 1 if specials else 0
        self._unscanned = ""
        self._unsplit = ""
        self._window = b""

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Consume a chunk and return the newly stable ids. Set ``final`` to flush the buffers."""
        text = self._unscanned + chunk
        stable_end = len(text) if final else max(0, len(text) - self._special_lookahead)
        ids, start = [], 0
        for match in self._specials.finditer(text):
            if match.start() < stable_end:
                ids.append(self._split(text[start : match.start()], final=True))
                ids.append(_pack_ids([self._vocabulary.specials[match.group()]]))
                start = match.end()
        end = max(start, stable_end)
        self._unscanned = text[end:]
        return b"".join([*ids, self._split(text[start:end], final)])

    def stream(self, text: str) -> Iterator[bytes]:
        """Encode a complete text, yielding packed ids chunk by chunk."""
        for start in range(0, len(text), _CHUNK_SIZE):
            yield self.feed(
                text[start : start + _CHUNK_SIZE],
                final=start + _CHUNK_SIZE >= len(text),
            )

    def _split(self, text: str, final: bool) -> bytes:
        pretokens = self._vocabulary.pieces.findall(
            self._unsplit + text, concurrent=False
        )
        self._unsplit, first_pending = "", ""
        while pretokens and not final and len(self._unsplit) < _PRETOKEN_LOOKAHEAD:
            first_pending = pretokens.pop()
            self._unsplit = first_pending + self._unsplit
        ids = [self._close(pretokens.pop(0))] if pretokens and self._window else []
        ids.extend(map(self._finished.__getitem__, pretokens))
        if len(first_pending) > _SHORT_PRETOKEN_LENGTH:
            prefix = first_pending[:-_PRETOKEN_LOOKAHEAD]
            self._unsplit = self._unsplit[len(prefix) :]
            ids.append(self._extend(prefix))
        return b"".join(ids)

    def _extend(self, text: str) -> bytes:
        """Extend the pending pretoken and emit the tokens that end before the lookahead region."""
        self._window += text.encode()
        stable_bytes = len(self._window) - self._vocabulary.lookahead
        if stable_bytes <= self._vocabulary.lookahead:
            return b""
        tokens = self._vocabulary.merge(self._window)
        offsets = lengths_to_offsets(
            [len(self._vocabulary.spellings[token]) for token in tokens]
        )
        n_stable = np.searchsorted(offsets[1:], stable_bytes)
        self._window = self._window[offsets[n_stable] :]
        return _pack_ids(tokens[:n_stable])

    def _close(self, text: str) -> bytes:
        window, self._window = self._window + text.encode(), b""
        return _pack_ids(self._vocabulary.merge(window))


class Decoder:
    """A streaming decoder from ids to text. It buffers up to 3 bytes of incomplete UTF-8.

    Malformed bytes are replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, id_to_bytes: Mapping[int, bytes]) -> None:
        self._spellings = id_to_bytes
        self._unfinished = b""

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Consume ids and return the completed characters. Set ``final`` to flush the buffer."""
        data = self._unfinished + b"".join(filter(None, map(self._spellings.get, ids)))
        text, n_consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[n_consumed:]
        return text

    def stream(self, ids: np.ndarray) -> Iterator[str]:
        """Decode a complete id sequence, yielding text chunk by chunk."""
        for start in range(0, len(ids), _CHUNK_SIZE):
            yield self.feed(
                ids[start : start + _CHUNK_SIZE].tolist(),
                final=start + _CHUNK_SIZE >= len(ids),
            )


def _encode_block(encoder: Encoder, texts: pa.Array, packed: bool) -> pa.Array:
    rows = [b"".join(encoder.stream(text)) for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(row) // PACKED_ID_DTYPE.itemsize for row in rows])
    return ids_array(offsets, np.frombuffer(b"".join(rows), PACKED_ID_DTYPE), packed)


def _decode_block(decoder: Decoder, ids: pa.Array) -> pa.Array:
    return pa.array(
        ["".join(decoder.stream(ids_to_numpy(row))) for row in ids], pa.string()
    )


def _n_tokens(packed: bool) -> Column:
    return (
        F.octet_length("ids") / PACKED_ID_DTYPE.itemsize if packed else F.size("ids")
    ).cast("bigint")


def encode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding or replacing ``ids`` and ``n_tokens``.

    Null or empty text produces no ids, and special tokens in the text map to their ids. All rows
    are preserved, including duplicates, and empty input gives empty output. ``packed`` selects the
    format of ``ids`` (see :mod:`twinsift.llm.tokens`).
    """
    encoder = broadcast_value(documents.sparkSession, Encoder(vocabulary))
    encode_udf = make_text_udf(
        lambda texts: _encode_block(encoder.value, texts, packed), ids_type(packed)
    )
    encoded_df = ensure_parallelism(documents, ["doc_id"]).withColumn(
        "ids", encode_udf("text")
    )
    return encoded_df.withColumn("n_tokens", _n_tokens(packed))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or array ``ids``, adding or replacing the ``decoded`` column.

    Null decodes to an empty string. All rows are preserved, including duplicates, and empty input
    gives empty output.
    """
    decoder = broadcast_value(rows.sparkSession, Decoder(vocabulary.spellings))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_block(decoder.value, ids)

    return rows.withColumn("decoded", F.arrow_udf(decode_batch, "string")("ids"))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two.

    Null text decodes to an empty string. All rows are preserved; empty input gives empty output.
    """
    codec = broadcast_value(
        documents.sparkSession, (Encoder(vocabulary), Decoder(vocabulary.spellings))
    )

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = codec.value
        ids = _encode_block(encoder, texts, packed)
        return pa.StructArray.from_arrays(
            [ids, _decode_block(decoder, ids)], ["ids", "decoded"]
        )

    round_trip_udf = make_text_udf(
        encode_and_decode, f"ids {ids_type(packed)}, decoded string"
    )
    nested_df = ensure_parallelism(documents, ["doc_id"]).withColumn(
        "ids", round_trip_udf("text")
    )
    flattened_df = nested_df.withColumns(
        {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    )
    return flattened_df.withColumn("n_tokens", _n_tokens(packed))
