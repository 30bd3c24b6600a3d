"""Byte-pair encoding and decoding with batched merge rounds in numpy.

Reads a tokenizer file in the public JSON format whose model is BPE with an
end-of-word suffix over byte characters. Words that a task has not met before
are encoded together: their symbols lie in one flat array, each round finds
every word's lowest-ranked pair by binary search in the sorted pair keys and
merges it. Known words come from a bounded cache. Texts are independent, so the
work is one pass without a shuffle.

Defined results: a null text counts as empty and has no tokens. Any text can be
encoded, as every byte has a symbol. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

CACHED_WORDS = 600_000
NONE = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer definition (the parsed JSON)."""

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in vocab.items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}
        self.added = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        splits = [p for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars])
        self.final = np.array([vocab[c + suffix] for c in chars])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.cache: dict[str, bytes] = {}

    def normalize(self, text: str) -> str:
        """NFC and lower case. Characters are lowered one by one, so a capital sigma has no special final form."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol with its right neighbour, or NONE."""
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (word[:-1] == word[1:]), self.order[at], NONE)

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word."""
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data])
        flat = np.frombuffer(b"".join(data), np.uint8)
        symbols, ends = self.inner[flat], np.cumsum(sizes) - 1
        symbols[ends] = self.final[flat[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            ranks = self._ranks(symbols, word) if len(symbols) > 1 else np.array([], np.int64)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(np.append(ranks, NONE), starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            active = np.repeat(lowest < NONE, lengths)
            done_symbols.append(symbols[~active])
            done_words.append(word[~active])
            hit = active & (np.append(ranks, NONE) == np.repeat(lowest, lengths))
            # In a run of equal symbols the pairs overlap: every second one is merged, from the left.
            run = np.arange(len(hit)) - np.maximum.accumulate(np.where(hit, 0, np.arange(len(hit)) + 1))
            hit &= run % 2 == 0
            symbols = np.where(hit, self.merged[np.where(hit, np.append(ranks, 0), 0)], symbols)
            keep = active & ~np.r_[False, hit[:-1]]
            symbols, word = symbols[keep], word[keep]
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.split(symbols[order], np.cumsum(np.bincount(word, minlength=len(words)))[:-1])

    def split(self, text: str) -> list[str]:
        """The words of a text; added tokens stand as words of their own."""
        if self.added_split is None or not self.added_split.search(text):
            return self.words.findall(self.normalize(text))
        out = []
        for part in self.added_split.split(text):
            # The marker keeps an added token apart from ordinary text that reads the same after lower-casing.
            out += ["\0" + part] if part in self.added else self.words.findall(self.normalize(part))
        return out

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        new = list({word for words in split for word in words if word not in self.cache})
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = list({word for words in split for word in words})
        plain = [word for word in new if word[1:] not in self.added]
        self.cache.update((word, self.added[word[1:]].to_bytes(4, "little")) for word in new if word[1:] in self.added)
        if plain:
            self.cache.update(zip(plain, (ids.astype("<u4").tobytes() for ids in self.merge(plain))))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text form of token ids: the tokens with spaces between them, as the format defines without a decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def load(tokenizer: str) -> WordBpe:
    return WordBpe(json.loads(Path(tokenizer).read_text(encoding="utf-8")))


def _batches(texts: pd.Series, most: int = 2_000_000) -> Iterator[slice]:
    """Slices of about ``most`` characters, so that memory follows the longest text and not the batch."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= most:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def tokenize(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``token_ids`` (packed little-endian 32-bit integers) and ``decoded`` text."""
    definition = docs.sparkSession.sparkContext.broadcast(json.loads(Path(tokenizer).read_text(encoding="utf-8")))

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = WordBpe(definition.value)
        for batch in batches:
            texts = batch["text"].fillna("")
            for part in _batches(texts):
                ids = bpe.encode_batch(texts.iloc[part].tolist())
                yield pd.DataFrame({"id": batch["id"].iloc[part], "token_ids": ids, "decoded": [bpe.decode(x) for x in ids]})

    rows = docs.selectExpr(f"cast(`{id_col}` as string) as id", f"`{text_col}` as text")
    kind = docs.schema[id_col].dataType.simpleString()
    return (rows.mapInPandas(encoded, "id string, token_ids binary, decoded string")
                .selectExpr(f"cast(id as {kind}) as `{id_col}`", "token_ids", "decoded"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = tokenize(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
    return tokens.selectExpr("doc_id", "cast(octet_length(token_ids) div 4 as bigint) as n_tokens",
                             "sha2(token_ids, 256) as ids_sha256", "sha2(decoded, 256) as decoded_sha256")
