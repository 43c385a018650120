"""Byte-pair encoding and decoding of whole texts with a published word vocabulary.

``WordBpe`` reads a tokenizer file whose words end in a suffix token (``</w>``), whose
text is composed, lower-cased and split at white space, and that has no decoder: decoded
text is the token strings joined by one space.  It gives the ids that the ``tokenizers``
library gives without special tokens added.

A short word is held as two contiguous arrays, its parts and the merge rank of each part
with its right neighbour: find the lowest rank, delete that boundary, refresh the two ranks
beside it, until no pair can merge.  The words of a batch that are new to the task take
these steps side by side, one row each.  Words of more than ``SHORT_WORD`` bytes use a heap
instead, since scanning would take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnos.llm.batches import map_batches
from limnos.sources.tables import read_table

#: File name of the vocabulary in the tokenizer folder.
VOCABULARY_FILE = "word_bpe_49k.json"

SHORT_WORD = 64
NO_MERGE = np.int32(2**31 - 1)
#: Encoded words that a task remembers before it starts anew; most words repeat soon.
REMEMBERED_WORDS = 250_000
REMEMBERED_CHARACTERS = 4_000_000

#: Characters that Python's ``str.split`` takes for white space and Unicode does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for 256 and up.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder made from the settings of a tokenizer file; ``tokens`` has the strings to decode to."""

    def __init__(self, settings: dict):
        model = settings["model"]
        if (model["type"], settings["decoder"], settings["post_processor"]) != ("BPE", None, None):
            raise ValueError("the file must hold a BPE model without decoder and post-processor")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.tokens = dict(map(reversed, vocabulary.items()))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank_of = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        pairs = np.array([*self.rank_of], np.int64).reshape(-1, 2) @ [1 << 32, 1]
        self.pair_ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.pair_ranks]
        self.inner = np.array([vocabulary[c] for c in byte_characters()], np.int32)
        self.last = np.array([vocabulary[c + suffix] for c in byte_characters()], np.int32)
        self.letter_ranks = [self._ranks(*np.meshgrid(self.inner, right, indexing="ij"))
                             for right in (self.inner, self.last)]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.special_at = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: ids by word, as bytes: unlike lists, these cost the garbage collector nothing
        self.remembered: dict[str, bytes] = {}
        self.characters = 0

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of parts; ``NO_MERGE`` where they can't merge."""
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NO_MERGE)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, none of them empty, as the bytes of 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = [b""] * len(words)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length).tolist()
            if length > SHORT_WORD:
                found = [np.array(self._encode_long(words[k]), np.int32).tobytes() for k in same]
            else:
                found = self._encode_short(b"".join([words[k] for k in same]), int(length))
            for k, word_ids in zip(same, found):
                ids[k] = word_ids
        return ids

    def _encode_short(self, letters: bytes, length: int) -> list[bytes]:
        """Ids of words of ``length`` bytes each, given without anything between them."""
        letters = np.frombuffer(letters, np.uint8).reshape(-1, length)
        parts = self.inner[letters]
        parts[:, -1] = self.last[letters[:, -1]]
        ranks = self.letter_ranks[0][letters[:, :-1], letters[:, 1:]]
        ranks[:, -1:] = self.letter_ranks[1][letters[:, -2:-1], letters[:, -1:]][:, : length - 1]
        ids = [b""] * len(parts)
        rows = np.arange(len(parts))
        while len(rows):
            each, width = np.arange(len(rows)), parts.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), int)
            lowest = ranks[each, at] if width > 1 else np.full(len(rows), NO_MERGE)
            ended = lowest == NO_MERGE
            if ended.any():
                whole = parts[ended].tobytes()
                for k, row in enumerate(rows[ended].tolist()):
                    ids[row] = whole[4 * width * k : 4 * width * (k + 1)]
                rows, parts, ranks, at, lowest = (x[~ended] for x in (rows, parts, ranks, at, lowest))
                each = each[: len(rows)]
            if not len(rows):
                break
            # every row still here loses one boundary, so all stay equally long
            parts[each, at] = self.merged[lowest]
            kept = np.ones(parts.shape, bool)
            kept[each, at + 1] = False
            parts = parts[kept].reshape(len(rows), width - 1)
            kept = np.ones(ranks.shape, bool)
            kept[each, at] = False
            ranks = ranks[kept].reshape(len(rows), width - 2)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            ranks[left, at[left] - 1] = self._ranks(parts[left, at[left] - 1], parts[left, at[left]])
            ranks[right, at[right]] = self._ranks(parts[right, at[right]], parts[right, at[right] + 1])
        return ids

    def _encode_long(self, word: bytes) -> list[int]:
        """The same merges, lowest rank first and then leftmost, from a heap of boundaries."""
        parts = [*self.inner[[*word[:-1]]].tolist(), int(self.last[word[-1]])] if word[1:] else [
            int(self.last[word[-1]])]
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                pair = parts[at], parts[after[at]]
                if (rank := self.rank_of.get(pair)) is not None:
                    heapq.heappush(heap, (rank, at, *pair))

        for at in range(len(parts)):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            gone = after[at]
            if parts[at] != left or gone < 0 or parts[gone] != right:
                continue
            parts[at], parts[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [part for part in parts if part >= 0]

    def _remember(self, words: Iterable[str]) -> None:
        """Encode words, which hold no white space, that the task doesn't know yet."""
        if len(self.remembered) > REMEMBERED_WORDS or self.characters > REMEMBERED_CHARACTERS:
            self.remembered, self.characters = {}, 0
        new = [word for word in set(words) if word not in self.remembered]
        # each capital letter is lowered alone: a final sigma stays the common one
        lower = unicodedata.normalize("NFC", "\n".join(new)).replace("Σ", "σ").lower().split("\n")
        split = {w: self.pieces.findall(w) for w in lower if not w.isalpha()}
        pieces = list({w for w in lower if w not in split} | {*chain.from_iterable(split.values())})
        ids = dict(zip(pieces, self.encode_words([piece.encode() for piece in pieces])))
        for word, low in zip(new, lower):
            self.remembered[word] = b"".join([ids[w] for w in split[low]]) if low in split else ids[low]
            self.characters += len(word)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; strings of special tokens in them become those tokens."""
        words = [self._words(text) for text in texts]
        self._remember(chain.from_iterable(words))
        for token, i in self.special.items():
            self.remembered[token] = np.int32(i).tobytes()
        known = self.remembered.__getitem__
        return [np.frombuffer(b"".join(map(known, own)), np.int32) for own in words]

    def _words(self, text: str) -> list[str]:
        """Parts of ``text`` between white space, and the special tokens in it."""
        if "<" in text and self.special_at is not None and self.special_at.search(text):
            return [w for part in self.special_at.split(text)
                    for w in ([part] if part in self.special else self._words(part))]
        return [w for w in regex.split(r"\s+", text) if w] if SEPARATORS.search(text) else text.split()


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_texts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids of the whole text) of each row of ``documents``.

    A null or empty text has no ids.  Rows with a null or repeated ``doc_id`` are kept as
    they are, and columns other than ``doc_id`` and ``text`` are not read.  The driver reads
    the vocabulary once, so executors need no copy of the file.
    """
    shared = documents.sparkSession.sparkContext.broadcast(WordBpe.from_file(vocabulary_file))

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        ids = shared.value.encode([text or "" for text in batch.column("text").to_pylist()])
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return {"doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), encode,
                       "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (their text) of each row of ``encoded``.

    Null ids decode to an empty text.  Token strings are looked up in a constant array, so no
    second Python process with a vocabulary of its own runs beside the one that encodes.
    """
    strings = WordBpe.from_file(vocabulary_file).tokens
    # no token holds the null character: vocabularies have another one for that byte
    every = F.split(F.lit("\0".join(strings.get(i, "") for i in range(max(strings) + 1))), "\0")
    text = F.array_join(F.transform("ids", lambda i: every[i]), " ")
    return encoded.select("doc_id", "ids", F.coalesce(text, F.lit("")).alias("decoded"))


def token_digests(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Length and digests of each document's ids and of the text they decode to.

    ``ids_sha256`` is taken over the decimal ids joined by one space, ``decoded_sha256``
    over the decoded text in UTF-8.
    """
    coded = decode_ids(encode_texts(documents, vocabulary_file), vocabulary_file)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens, to prove a tokenized corpus against its source."""
    return token_digests(read_table(spark, tables_dir, "documents"), vocabulary_path())
