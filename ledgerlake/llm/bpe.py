"""Byte-level BPE encoding and decoding.

A text is split into pieces by the usual pattern of byte-level vocabularies.  The
adjacent pairs of a piece lie in a segment tree by rank, whose root is the leftmost
pair of the lowest rank; merging it changes three leaves and their paths to the root,
so a piece of n bytes takes O(n log n) steps however long it is.  Pieces recur, so
each worker remembers short ones.

The vocabulary is read once by the driver and broadcast: it is a few megabytes and
doesn't grow with the texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shipping import shared

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED, SHORT = 1 << 19, 64  # pieces in each half of a worker's memory, and their most characters
ID, PLACE = 32, 40  # bits for a token's id, and for a pair's place in its piece
NEVER = 1 << 62


def _letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Remembered(dict):
    """Ids of short pieces.  When it is full, those not used since it was last full go."""

    def __init__(self, find, most: int) -> None:
        self.find, self.most, self.older = find, most, {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece) or self.find(piece)
        if len(piece) <= SHORT:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[piece] = found
        return found


class Codec:
    """Encodes and decodes with a byte-level BPE vocabulary in JSON form."""

    def __init__(self, definition: str, remembered: int = REMEMBERED) -> None:
        self.definition, self.remembered = definition, remembered
        known = json.loads(definition)
        letters = _letters()
        vocabulary = known["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in known["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        tokens |= {i: text.encode() for text, i in self.special.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = [0] * 256
        for letter, byte in letters.items():
            self.bytes[byte] = vocabulary[letter]
        self.ranks, self.made = {}, []  # rank of each mergeable pair, and the token that each rank makes
        for rank, pair in enumerate(known["model"]["merges"]):
            one, two = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocabulary[one] << ID | vocabulary[two]] = rank << PLACE
            self.made.append(vocabulary[one + two])
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known = _Remembered(self._piece, remembered)

    def __reduce__(self):
        return Codec, (self.definition, self.remembered)

    def _piece(self, piece: str) -> bytes:
        letters, rank = self.bytes, self.ranks.get
        ids = [letters[b] for b in piece.encode()]
        n = len(ids)
        if n == 1:
            return pack("<i", ids[0])
        size = 1 << (n - 2).bit_length()  # leaves, one for each adjacent pair: its rank, then its place
        level = [rank(a << ID | b, NEVER) + i for i, (a, b) in enumerate(zip(ids, ids[1:]))]
        tree = level = level + [NEVER] * (size - n + 1)
        while len(level) > 1:
            level = [a if a < b else b for a, b in zip(level[::2], level[1::2])]
            tree = level + tree
        tree = [NEVER, *tree]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (least := tree[1]) < NEVER:
            i = least & (1 << PLACE) - 1
            gone = after[i]
            merged = ids[i] = self.made[least >> PLACE]
            ids[gone] = -1
            last, first = after[gone], before[i]
            after[i] = last
            # The merged pair's own leaf comes last: until then it stops the others' updates early.
            changed, here = [], NEVER
            if last < n:
                before[last] = i
                changed.append((gone, NEVER))
                here = rank(merged << ID | ids[last], NEVER) + i
            if first >= 0:
                changed.append((first, rank(ids[first] << ID | merged, NEVER) + first))
            changed.append((i, here))
            for k, value in changed:
                k += size
                tree[k] = value
                while k > 1:
                    other = tree[k ^ 1]
                    k >>= 1
                    if other < value:
                        value = other
                    if tree[k] == value:
                        break
                    tree[k] = value
        ids = [x for x in ids if x >= 0]
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as consecutive 32-bit integers; special tokens' strings become their ids."""
        parts = self.specials.split(text) if self.specials else [text]
        piece, find = self.known.__getitem__, self.pieces.findall
        return b"".join(
            pack("<i", self.special[part]) if k % 2 else b"".join(map(piece, find(part))) for k, part in enumerate(parts))

    def decode(self, ids: list[int]) -> str:
        """The text of ids of the vocabulary; broken UTF-8 is replaced."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _codec(df: DataFrame, tokenizer: str, remembered: int = REMEMBERED):
    with open(tokenizer, encoding="utf-8") as f:
        return shared(df.sparkSession, Codec(f.read(), remembered))


def encode(df: DataFrame, tokenizer: str, text: str = "text", remembered: int = REMEMBERED) -> DataFrame:
    """Add ``tokens``, a struct of every whole text's token ``ids``, ``ids_sha256`` (of the
    ids as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the text that
    they decode to).

    ``tokenizer`` is the path of a byte-level BPE vocabulary in JSON form, readable by
    the driver.  No special tokens are added.  Null texts count as empty.  A column called
    ``tokens`` is replaced.  Workers keep the ids of up to twice ``remembered`` short pieces:
    fewer take less memory and more time.
    """
    codec = _codec(df, tokenizer, remembered)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found, digests, decoded = [], [], []
            for x in column:
                ids = codec().encode(x.as_py() or "")
                found.append(ids)
                digests.append(sha256(ids).hexdigest())
                decoded.append(sha256(codec().decode(np.frombuffer(ids, "<i4").tolist()).encode()).hexdigest())
            ends = np.cumsum([0, *map(len, found)]) // 4
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), "<i4"))
            yield pa.StructArray.from_arrays([lists, pa.array(digests, pa.string()), pa.array(decoded, pa.string())],
                                             ["ids", "ids_sha256", "decoded_sha256"])

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    kind = "ids array<int>, ids_sha256 string, decoded_sha256 string"
    return df.withColumn("tokens", F.arrow_udf(run, kind).asNondeterministic()(text))


def decode(df: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that token ids stand for, special tokens included.  Null ids
    give null.  A column called ``decoded`` is replaced."""
    codec = _codec(df, tokenizer)

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([codec().decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in column], pa.string())

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return df.withColumn("decoded", F.arrow_udf(run, "string").asNondeterministic()(ids))
