"""Byte-level BPE encoding and decoding, with shared word prefixes encoded once.

The last token of a word's encoding depends on the word alone, and so does the last
token of each of its prefixes: cut that token off, and the rest is encoded as if it
stood alone.  Distinct words go into a trie; a depth-first walk finds the last token
at each node from those above it, so words that begin alike share that work.  A
word's ids are then read backwards from its end.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailypulse.llm.tokenizing import ID_TYPE, ChunkedEncoder, Ids, byte_of_character, read_tokenizer, starts_words_at_spaces, text_batches
from dailypulse.llm.workers import map_batches

# How byte-level tokenizers split text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Remembered pairs of tokens take about 100 bytes each.
PAIRS_HELD = 300_000

# Keys of a trie node beside the bytes that lead on from it.
ANY_WORD, ENDING = -1, -2


class BytePairCodec:
    """Encodes words and decodes ids by the rules in a tokenizer file's bytes."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        if not starts_words_at_spaces(config) or config["model"].get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        added = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in config.get("added_tokens", [])):
            raise ValueError("special strings that take in their surroundings are not supported")
        as_byte = byte_of_character()
        names = {k: v for k, v in config["model"]["vocab"].items() if k not in added}
        self.id_of = {bytes(as_byte[c] for c in name): i for name, i in names.items()}
        self.bytes_of = {i: b for b, i in self.id_of.items()} | {i: s.encode() for s, i in added.items()}
        self.added = added
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

        merges = [m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]]
        self.rank = {(names[a], names[b]): r for r, (a, b) in enumerate(merges)}
        parts = {names[a + b]: (names[a], names[b], r) for r, (a, b) in enumerate(merges)}
        self.right_edge = {i: self._edge(i, parts, 1) for i in names.values()}
        self.left_edge = {i: self._edge(i, parts, 0) for i in names.values()}
        self.stable: dict[int, bool] = {}

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge while merges build ``token``, each with the
        rank of the merge that uses it up."""
        edge = [(token, float("inf"))]
        while token in parts:
            edge.append((parts[token][side], parts[token][2]))
            token = parts[token][side]
        return edge

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether no merge reaches across the border when ``right`` follows ``left``.
        Of equal merges the leftmost goes first."""
        pair = left << 32 | right
        known = self.stable.get(pair)
        if known is None:
            if len(self.stable) > PAIRS_HELD:
                self.stable.clear()
            known = self.stable[pair] = not any(
                (r := self.rank.get((a, b))) is not None and r < a_used and r <= b_used
                for a, a_used in self.right_edge[left]
                for b, b_used in self.left_edge[right]
            )
        return known

    def last_token(self, word: bytes, end: int, last: list[int]) -> int:
        """The last token of ``word[:end]``; ``last`` holds those of its prefixes."""
        for start in range(end - 1, -1, -1):
            token = self.id_of.get(word[start:end])
            if token is not None and (not start or self.stays_apart(last[start], token)):
                return token
        raise ValueError("the vocabulary lacks a byte")

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of each of the distinct ``words``, by one walk over their trie."""
        found: dict[bytes, bytes] = {}
        last = [-1]
        todo: list[tuple[dict | bytes, int]] = [(trie(words), 0)]
        while todo:
            node, depth = todo.pop()
            leaf = isinstance(node, bytes)
            word = node if leaf else node.get(ANY_WORD, b"")
            del last[max(depth, 1):]
            for end in range(max(depth, 1), (len(word) if leaf else depth) + 1):
                last.append(self.last_token(word, end, last))
            if leaf or ENDING in node:
                found[word[:len(last) - 1]] = self._read_back(last)
            if not leaf:
                todo.extend((child, depth + 1) for byte, child in node.items() if byte >= 0)
        return found

    def _read_back(self, last: list[int]) -> bytes:
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return np.array(ids[::-1], ID_TYPE).tobytes()

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split = [[w.encode() for w in WORDS.findall(c)] for c in chunks]
        ids = self.encode_words(set().union(*split))
        return [b"".join([ids[w] for w in words]) for words in split]

    def encode_text(self, text: str) -> bytes:
        parts = self.splitter.split(text) if self.splitter else [text]
        return b"".join(
            np.array([self.added[p]], ID_TYPE).tobytes() if p in self.added else self.encode_chunks([p])[0]
            for p in parts if p
        )

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        known = self.bytes_of
        return b"".join([known[i] for i in np.frombuffer(ids, ID_TYPE).tolist()]).decode("utf-8", "replace")


def trie(words: set[bytes]) -> dict:
    """A trie of ``words``.  What only one word has is left as that word, so a long
    word takes no more nodes than it shares bytes with another."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            below = node.get(word[depth])
            if below is None:
                node[word[depth]] = word
                break
            depth += 1
            if isinstance(below, bytes):
                split = {ANY_WORD: below}
                split[below[depth] if len(below) > depth else ENDING] = below
                node[word[depth - 1]] = below = split
            node = below
        else:
            node[ENDING] = word
            node.setdefault(ANY_WORD, word)
    return root


@lru_cache(maxsize=2)
def codec(content: bytes) -> tuple[BytePairCodec, ChunkedEncoder]:
    own = BytePairCodec(content)
    return own, ChunkedEncoder(own.encode_text, lambda chunks: Ids.of(own.encode_chunks(chunks)), list(own.added), max_bytes=10_000_000)


def encode(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """Token ids of every whole text, and with ``decode`` the text read back from them.

    Takes ``doc_id`` and ``text``; other columns are left out.  ``tokenizer`` is the path
    of a byte-level BPE file.  Returns ``doc_id``, ``ids`` (little-endian 32-bit integers,
    in one binary value) and, if asked for, ``decoded``.  A null text counts as empty and
    gives no ids.  Each row is encoded on its own, so repeated rows and ids stay.
    """
    content = read_tokenizer(tokenizer)
    fields = [("doc_id", pa.int64()), ("ids", pa.binary())] + [("decoded", pa.string())] * decode
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, encoder = codec(content)
        for batch in text_batches(batches):
            ids = list(encoder.encode(batch.column(1).to_pylist()))
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([own.decode(i) for i in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, run, "doc_id bigint, ids binary" + ", decoded string" * decode)
