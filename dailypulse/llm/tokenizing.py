"""Encode whole texts with a public tokenizer, doing the work for each distinct word once.

A byte-level tokenizer always starts a new word at a space that has a
non-space after it, so a text can be cut there and the chunks encoded apart.
Punctuation marks are cut off too.  Natural text repeats its words, and a worker
remembers the ids of those it has seen.  Texts where the cut would not be exact, and tokenizers of other kinds, are
encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")

# A space that another space or the end follows belongs to a longer run of white space.
RUN_OF_SPACES = re.compile(r" \s")
SLICE_CHARS = 1_000_000
GROUP_CHARS = 8_000_000

# Within a chunk, words also end where a letter meets a punctuation mark or a line break, but
# for apostrophes, which may belong to the letters after them, and breaks that follow white
# space.  These are the letters of Latin scripts; words of others stay with their marks.
# The second pattern finds the spaces that the first has put in.
LETTER, MARK = "[A-Za-zÀ-ÖØ-öø-ʯ]", r"[!-&(-/:-@\[-`{-~]"
WORD = re.compile(f" ?{LETTER}+")
WORD_BORDERS = [rf"({LETTER})({MARK}|\n)", rf"({MARK}\n?| \n)({LETTER})"]


def byte_of_character() -> dict[str, int]:
    """Vocabulary files write a byte as the character of that number if it can be
    seen, and the others, in order, as the characters from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


BYTE_LETTERS = np.array([ord(c) for c, _ in sorted(byte_of_character().items(), key=lambda item: item[1])], "<u2")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """The tokenizer file's bytes, at most a few megabytes, which tasks get with their code.
    Executors then need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, each cut before a space."""
    start = 0
    while len(text) - start > size:
        end = text.find(" ", start + size)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


class Ids:
    """Ids of many strings, one after another, and how many each string has."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids, self.counts = ids, counts
        self.ends = np.cumsum(counts)

    @classmethod
    def of(cls, found: list[bytes]) -> Ids:
        counts = np.fromiter(map(len, found), np.int64, len(found)) // ID_TYPE.itemsize
        return cls(np.frombuffer(b"".join(found), ID_TYPE), counts)

    def __add__(self, other: Ids) -> Ids:
        return Ids(np.concatenate([self.ids, other.ids]), np.concatenate([self.counts, other.counts]))

    def take(self, places: np.ndarray) -> Ids:
        """The ids of the strings at ``places``, in that order."""
        counts = self.counts[places]
        found = Ids(self.ids, counts)
        at = np.repeat(self.ends[places] - found.ends, counts)
        at += np.arange(len(at))
        found.ids = self.ids[at]
        return found

    def joined(self, ends: np.ndarray) -> Ids:
        """The same ids for fewer strings; each joins those up to the next of ``ends``."""
        return Ids(self.ids, np.diff(np.append(0, self.ends)[ends], prepend=0))


class ChunkedEncoder:
    """Ids of whole texts as little-endian 32-bit integers.

    ``encode_chunks`` gives the ids of many chunks at once, ``encode_whole`` those
    of one text.  ``special`` strings have ids of their own wherever they stand.
    Words are remembered within about ``max_bytes``.  When they take more, only those of
    the latest texts are kept.
    """

    def __init__(
        self,
        encode_whole: Callable[[str], bytes],
        encode_chunks: Callable[[list[str]], Ids] | None,
        special: list[str],
        max_bytes: int = 30_000_000,
    ):
        self.encode_whole = encode_whole
        self.encode_chunks = encode_chunks
        self.special = special
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.large_string())
        self.word_ids = Ids.of([])

    def can_cut(self, text: str) -> bool:
        return (
            self.encode_chunks is not None
            and not any(s in text for s in self.special)
            and not text.endswith(" ")
            and RUN_OF_SPACES.search(text) is None
        )

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        can_cut = [self.can_cut(text) for text in texts]
        small = self._encode_cut([t for t, cut in zip(texts, can_cut) if cut and len(t) <= GROUP_CHARS])
        for text, cut in zip(texts, can_cut):
            if not cut:
                yield self.encode_whole(text)
            elif len(text) <= GROUP_CHARS:
                yield next(small)
            else:
                yield b"".join(ids for part in slices(text, GROUP_CHARS) for ids in self._encode_cut([part]))

    def _encode_cut(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts that can be cut at each space.  Each distinct chunk is looked up
        once, and its ids are then put wherever it stands."""
        if not texts:
            return
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        ends = split.offsets.to_numpy()[1:]
        starts = split.offsets.to_numpy()[:-1]
        chunks = split.flatten().dictionary_encode()
        places = chunks.indices.to_numpy().astype(np.int64)
        # What starts a text follows no space, and so differs from the same chunk elsewhere.
        heads, places[starts] = places[starts], len(chunks.dictionary)
        spaced = np.bincount(places, minlength=len(chunks.dictionary) + 1)[:-1] > 0
        places = np.append(np.cumsum(spaced) - 1, 0)[places]
        places[starts] = spaced.sum() + np.arange(len(texts))
        names = chunks.dictionary
        found = self._chunk_ids(names.filter(pa.array(spaced)), names.take(pa.array(heads))).take(places).joined(ends)
        ids, end = found.ids.tobytes(), 0
        for size in (found.counts * ID_TYPE.itemsize).tolist():
            yield ids[end : end + size]
            end += size

    def _chunk_ids(self, after_space: pa.Array, heads: pa.Array) -> Ids:
        """The ids of chunks that follow a space, then those of chunks that start a text."""
        chunks = pa.concat_arrays([after_space, heads])
        marked = pc.invert(pc.utf8_is_alpha(chunks))
        cut = chunks.filter(marked)
        for border in WORD_BORDERS:
            cut = pc.replace_substring_regex(cut, border, r"\1 \2")
        chunks = pc.replace_with_mask(chunks, marked, cut)
        split = pc.split_pattern(chunks, " ")
        ends = split.offsets.to_numpy()[1:]
        spaced = np.zeros(ends[-1], bool)
        spaced[split.offsets.to_numpy()[: len(after_space)]] = True
        before = pc.if_else(pa.array(spaced), pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string()))
        words = pc.binary_join_element_wise(before, split.flatten(), pa.scalar("", pa.large_string())).dictionary_encode()
        return self._word_ids(words.dictionary).take(words.indices.to_numpy()).joined(ends)

    def _word_ids(self, words: pa.Array) -> Ids:
        """The ids of distinct ``words``, from memory if it has them."""
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        places = places.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.words) + np.arange(len(new))
        if len(new):
            self.words = pa.concat_arrays([self.words, new])
            self.word_ids += self.encode_chunks(new.to_numpy(zero_copy_only=False).tolist())
        found = self.word_ids.take(places)
        if self.words.nbytes + self.word_ids.ids.nbytes + self.word_ids.counts.nbytes > self.max_bytes:
            self.words, self.word_ids = words, found
        return found


def starts_words_at_spaces(config: dict) -> bool:
    """Whether the tokenizer splits words as the byte-level pattern does and alters no text before."""
    split = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and config["model"].get("dropout") is None
    )


@lru_cache(maxsize=2)
def library_encoder(content: bytes) -> ChunkedEncoder:
    """An encoder that asks the tokenizers library, for a ``.json`` file's bytes.
    Special strings in a text get their ids, and nothing is added, cut or padded."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(content)

    def whole(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def chunks(parts: list[str]) -> Ids:
        is_word = np.fromiter((WORD.fullmatch(part) is not None for part in parts), bool, len(parts))
        words, others = list(compress(parts, is_word)), list(compress(parts, ~is_word))
        order = np.where(is_word, np.cumsum(is_word) - 1, len(words) + np.cumsum(~is_word) - 1)
        return (encode_words(words) + encode_others(others)).take(order)

    def encode_words(words: list[str]) -> Ids:
        # Nothing in a word is cut, so the model can take it as it is, in its own spelling.
        spelled = BYTE_LETTERS[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le")
        tokenize, ids, counts = tokenizer.model.tokenize, array("I"), []
        for word in spelled.split(chr(BYTE_LETTERS[ord("\n")])) if words else []:
            tokens = tokenize(word)
            ids.extend([token.id for token in tokens])
            counts.append(len(tokens))
        return Ids(np.array(ids, ID_TYPE), np.array(counts, np.int64))

    def encode_others(parts: list[str]) -> Ids:
        found = tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        return Ids(np.array(found.ids, ID_TYPE), np.bincount(np.array(found.word_ids, np.int64), minlength=len(parts)))

    special = [t["content"] for t in config.get("added_tokens", [])]
    return ChunkedEncoder(whole, chunks if starts_words_at_spaces(config) else None, special)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of each batch, so that only a few texts' ids are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_batches(batches: Iterator[pa.RecordBatch], size: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Parts of each batch with about ``size`` bytes in the column ``text``: few enough to hold
    their ids at once, and many enough to encode together."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // size
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)
