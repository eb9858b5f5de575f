"""Byte-pair encoding and decoding as streaming transducers.

The vocabulary file is in the `tokenizers` JSON format with a byte-level
alphabet and an end-of-word suffix. Text is read in pieces that end at white
space. Inside a word, whether a merge happens can depend on what follows, but
only as far as chains of earlier merges reach; `sufficient_lookahead` computes
that distance from the merge list. A token is emitted once that many bytes
after it have been seen, so a word of any length needs constant memory.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staybook.llm.arrow import text_rows
from staybook.llm.tables import read

NEVER = 1 << 60
PIECE = 1 << 16


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Vocabulary:
    """Token strings, merges and special tokens of a vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        alphabet = byte_alphabet()
        self.inner = [ids[c] for c in alphabet]
        self.final = [ids[c + self.suffix] for c in alphabet]
        self.strings = [""] * (max(*ids.values(), *self.special.values()) + 1)
        for text, i in [*ids.items(), *self.special.items()]:
            self.strings[i] = text
        self.has_decoder = spec.get("decoder") is not None


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """How many bytes after a token can decide whether it is formed and kept.

    A merge (a, b) fails if b merges first with what follows, so it depends on
    the bytes of every earlier merge (b, c), and on what that merge depends on.
    Merges are visited in order of rank, when all earlier ones are known."""
    size = {i: 1 for i in [*vocabulary.inner, *vocabulary.final]}
    own: dict[int, int] = {}  # token: bytes after it that decide whether it is formed
    stolen: dict[int, int] = {}  # token: bytes after it that decide whether what follows takes it
    for (a, b), (_, new) in vocabulary.merges.items():
        size[new] = size[a] + size[b]
        own[new] = max(own.get(new, 0), own.get(b, 0), stolen.get(b, 0), own.get(a, 0) - size[b], 0)
        stolen[a] = max(stolen.get(a, 0), size[b] + own[new])
    return max([1, *own.values(), *stolen.values()])


class Encoder:
    """Turns text into token ids, piece by piece."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 200_000, window: int = 256):
        import regex

        self.v = vocabulary
        self.lookahead = sufficient_lookahead(vocabulary)
        self.window = window
        self.words = regex.compile(vocabulary.pattern)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.known: dict[str, tuple[int, ...]] = {}
        self.remembered = remembered

    def _merged(self, symbols: list[int]) -> list[int]:
        merges = self.v.merges
        none = (NEVER, -1)
        ranks = [merges.get(p, none) for p in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best is none:
                break
            at = ranks.index(best)
            symbols[at:at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = merges.get((symbols[at - 1], best[1]), none)
            if at < len(ranks):
                ranks[at] = merges.get((best[1], symbols[at + 1]), none)
        return symbols

    def _word(self, word: str) -> tuple[int, ...]:
        data = word.encode("utf-8")
        if len(data) <= self.window + self.lookahead:
            symbols = [self.v.inner[b] for b in data]
            symbols[-1] = self.v.final[data[-1]]
            return tuple(self._merged(symbols))
        return tuple(self._stream(data))

    def _stream(self, data: bytes) -> Iterator[int]:
        """Tokens of a long word; each is emitted once it can no longer change."""
        at = 0
        while at < len(data):
            end = min(len(data), at + self.window + self.lookahead)
            symbols = [self.v.inner[b] for b in data[at:end]]
            if end == len(data):
                symbols[-1] = self.v.final[data[-1]]
            stable = len(symbols) if end == len(data) else len(symbols) - self.lookahead
            for token in self._merged(symbols):
                size = len(self.v.strings[token].removesuffix(self.v.suffix))
                if size > stable:
                    break
                yield token
                at += size
                stable -= size

    def _plain(self, text: str, out: list[tuple[int, ...]]) -> None:
        text = unicodedata.normalize("NFC", text)
        # letters are lowered one by one, so a final sigma has no form of its own
        text = (text.replace("Σ", "σ") if "Σ" in text else text).lower()
        known = self.known
        for word in self.words.findall(text):
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) < 64:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[word] = ids
            out.append(ids)

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        from itertools import chain

        import numpy as np

        packed, at = [], 0
        while at < len(text):
            end = at + PIECE
            while end < len(text) and not text[end].isspace():
                end += 1
            piece, at = text[at:end], end
            out: list[tuple[int, ...]] = []
            if "<|" in piece:
                for i, part in enumerate(self.specials.split(piece)):
                    out.append((self.v.special[part],)) if i % 2 else self._plain(part, out)
            else:
                self._plain(piece, out)
            packed.append(np.fromiter(chain.from_iterable(out), "<u4").tobytes())
        return b"".join(packed)


class Decoder:
    """Turns token ids back into text, some thousand ids at a time. Bytes go
    through an incremental UTF-8 decoder that holds back an unfinished
    character. With `tokens`, the vocabulary's own token strings come out,
    separated by spaces, as a vocabulary file without a decoder asks for;
    otherwise the text they stand for, with a space after every word."""

    def __init__(self, vocabulary: Vocabulary, tokens: bool):
        self.separator = b" " if tokens else b""
        if tokens:
            self.table = [s.encode("utf-8") for s in vocabulary.strings]
            return
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        special = set(vocabulary.special.values())
        self.table = []
        for i, s in enumerate(vocabulary.strings):
            stem = s.removesuffix(vocabulary.suffix) if vocabulary.suffix else s
            self.table.append(s.encode("utf-8") if i in special else
                              bytes(byte[c] for c in stem) + b" " * (stem != s))

    def decode(self, ids: bytes) -> str:
        import numpy as np

        state = codecs.getincrementaldecoder("utf-8")("replace")
        values, out = np.frombuffer(ids, "<u4"), []
        for at in range(0, len(values), PIECE):
            data = self.separator.join(map(self.table.__getitem__, values[at:at + PIECE].tolist()))
            out.append(state.decode((self.separator if at else b"") + data))
        out.append(state.decode(b"", True))
        return "".join(out)


def _content(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(texts: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key, ids` for every row: the token ids as packed little-endian unsigned
    32-bit integers. A null text has none. `vocabulary` is a file's path."""
    content = _content(vocabulary)

    def run(batches):
        encoder = Encoder(Vocabulary(content))
        for batch in batches:
            for first, end, rows in text_rows(batch, "_text"):
                ids = [encoder.encode(t or "") for t in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(ids, pa.binary())], names=[key, "ids"])

    given = texts.select(F.col(key), F.col(text).alias("_text"))
    kind = given.schema[0].dataType.simpleString()
    return given.mapInArrow(run, f"`{key}` {kind}, ids binary")


def decode(encoded: DataFrame, vocabulary: str, tokens: bool | None = None) -> DataFrame:
    """`encoded`, which has a column of packed `ids`, with `decoded`, their
    text. `tokens` is explained at `Decoder`; None follows the file."""
    content = _content(vocabulary)
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])

    def run(batches):
        v = Vocabulary(content)
        decoder = Decoder(v, not v.has_decoder if tokens is None else tokens)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("ids"))
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                text = [decoder.decode(x or b"") for x in column.slice(first, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text
    they decode to. The vocabulary is `word_bpe_49k.json` in `TOKENIZER_DIR`."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = decode(encode(read(spark, folder, "documents"), vocabulary), vocabulary)
    return rows.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
