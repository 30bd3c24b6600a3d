"""Encodes and decodes texts with a SentencePiece vocabulary of the merge type.

A merge-type encoding joins the best-scored neighbours over and over. The same
result is found here from left to right: take the longest piece at a position, if
it may follow the piece before it, else a shorter one; where none fits, mark the position as
failed and take back the piece before it. Two pieces may stand side by
side if merging their joined text gives just these two again. The longest
pieces of all positions come from one pass of an Aho-Corasick automaton.

Texts are cut where no piece can cross, mostly before spaces, and known parts come
from a bounded cache. Texts are independent, so the work is one pass without a
shuffle.

Defined results: a null text counts as empty and has no tokens. Characters without
a piece become byte tokens, so any text can be encoded. Repeated rows are encoded
each. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rebatescope.llm.bpe import _batches as slices_by_length

SPACE = "▁"
CACHED_PARTS = 800_000
CACHED_PAIRS = 1_000_000
#: Longer parts hardly ever repeat, so they are not cached.
LONGEST_CACHED = 64


class Vocabulary(NamedTuple):
    """What encoding needs of a model: scores and ids of the pieces that can merge, and the bytes each id stands for."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    contents: list[bytes]


def read_vocabulary(model: str) -> Vocabulary:
    """Reads a SentencePiece model file of the merge type that has byte tokens and keeps texts as they are."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    if pieces.normalize(" ﬁ  é ") != f"{SPACE * 2}ﬁ{SPACE * 2}é{SPACE}":
        raise ValueError(f"{model} rewrites texts before encoding, which is not supported")
    scores, ids, byte_ids, contents = {}, {}, [0] * 256, []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            contents.append(bytes([int(piece[1:-1], 16)]))
        elif pieces.is_control(i) or pieces.is_unknown(i):
            contents.append(b"")
        else:
            scores[piece], ids[piece] = pieces.get_score(i), i
            contents.append(piece.replace(SPACE, " ").encode())
    if not all(byte_ids):
        raise ValueError(f"{model} has no byte tokens")
    return Vocabulary(scores, ids, byte_ids, contents)


class PieceBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pairs: dict[str, bool] = {}
        self.parts: dict[str, bytes] = {}
        self.prefixes: dict[str, str] = {}
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in vocabulary.ids.items()}
        self.packed_bytes = [i.to_bytes(4, "little") for i in vocabulary.byte_ids]
        self.pieces = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        inside = set()
        for piece in vocabulary.scores:
            self.pieces.add_word(piece)
            inside.update(zip(piece, piece[1:]))
        self.pieces.make_automaton()
        joined = {c for pair in inside for c in pair}
        alone = "".join(re.escape(c) for c in map(chr, range(128)) if c not in joined)
        crossed = any(right == SPACE != left for left, right in inside)
        self.cut = re.compile("(?s).+" if crossed else f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+")

    def __reduce__(self):
        """Sends the vocabulary only. A Python worker unpacks a broadcast encoder once, so its tasks share the caches."""
        return PieceBpe, (self.vocabulary,)

    def merge(self, text: str) -> list[str]:
        """The defining procedure, for short texts: join the best-scored neighbours, the leftmost of equals, until none is a piece."""
        symbols, scores = list(text), self.vocabulary.scores
        while True:
            joins = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in scores]
            if not joins:
                return symbols
            _, i = min(joins)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces side by side; with nothing to the left, whether it makes the right one."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        known = self.pairs[left + " " + right] = self.merge(left + right) == [p for p in (left, right) if p]
        return known

    def shorter(self, piece: str) -> str:
        """The longest piece that the given one starts with; a single character always counts as one."""
        sizes = (n for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.vocabulary.scores)
        known = self.prefixes[piece] = piece[:next(sizes)]
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text."""
        size = len(text)
        ends = list(range(1, size + 1))
        for end, length in self.pieces.iter(text):
            start = end - length + 1
            # Matches come by rising end, so the last one of a start is its longest.
            ends[start] = end + 1
        fits, prefixes = self.pairs.get, self.prefixes.get
        failed = bytearray(size + 1)
        out, at, left = [], 0, ""
        piece = text[:ends[0]]
        while True:
            end = at + len(piece)
            known = False if failed[end] else fits(left + " " + piece)
            if known or known is None and self.fits(left, piece):
                out.append(piece)
                if end == size:
                    return out
                at, left = end, piece
                piece = text[at:ends[at]]
            elif end - at > 1:
                piece = prefixes(piece) or self.shorter(piece)
            else:
                failed[at] = 1
                piece = out.pop()
                at -= len(piece)
                left = out[-1] if out else ""

    def _part(self, part: str) -> bytes:
        packed = b"".join([self.packed.get(p) or b"".join([self.packed_bytes[b] for b in p.encode()]) for p in self.split(part)])
        if len(part) <= LONGEST_CACHED:
            if len(self.parts) >= CACHED_PARTS:
                self.parts.clear()
            self.parts[part] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        known = self.parts.get
        return b"".join(known(part) or self._part(part) for part in self.cut.findall(SPACE + text.replace(" ", SPACE)))

    def decode(self, ids: bytes) -> str:
        """The text of token ids, without the space that encoding puts before it."""
        data = b"".join(map(self.vocabulary.contents.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return data.decode("utf-8", "replace").removeprefix(" ")


def tokenize(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``token_ids`` (array) and ``decoded`` text."""
    encoder = docs.sparkSession.sparkContext.broadcast(PieceBpe(read_vocabulary(model)))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = encoder.value
        for batch in batches:
            texts = batch["text"].fillna("")
            for part in slices_by_length(texts):
                ids = [pieces.encode(text) for text in texts.iloc[part]]
                yield pd.DataFrame({"id": batch["id"].iloc[part], "token_ids": [np.frombuffer(i, "<i4") for i in ids],
                                    "decoded": [pieces.decode(i) for i in ids]})

    rows = docs.selectExpr(f"cast(`{id_col}` as string) as id", f"`{text_col}` as text")
    kind = docs.schema[id_col].dataType.simpleString()
    return (rows.mapInPandas(encoded, "id string, token_ids array<int>, decoded string")
                .selectExpr(f"cast(id as {kind}) as `{id_col}`", "token_ids", "decoded"))


def piece_digests(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = tokenize(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
    return tokens.selectExpr("doc_id", "cast(size(token_ids) as bigint) as n_tokens",
                             "sha2(array_join(token_ids, ','), 256) as ids_sha256", "sha2(decoded, 256) as decoded_sha256")
