"""Token ids of texts by a tokenizer file, with the words in use kept in memory."""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa

# White space as the byte-level split pattern knows it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02c1"
# A word of common letters up to an ASCII character that is no letter; else all up to the next white space.
_PARTS = re.compile(f" ?[{_LETTER}]+(?=[\\x00-@\\[-`{{-\\x7f]|$)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# White space beyond ASCII, and kinds of ASCII bytes.
_WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_IS_MARK = (np.arange(256) < 128) & ~_IS_SPACE & ~_IS_LETTER

#: Memory for the words of a generation.  A Python worker keeps two: a word goes when a whole generation has passed without it.
GENERATION_BYTES = 64 << 20
#: What a word takes beside its letters and ids.
_WORD_BYTES = 200
_JOINED_WORDS = 5_000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the parts of the UTF-8 texts between ``offsets`` start, if ASCII has all their white space.

    A part is a word with the space before it, what follows the word's ASCII
    letters, or white space: a run's last character stands apart from the rest.
    """
    space = _IS_SPACE[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = np.where(space[1:], ~space[:-1], space[:-1] & (data[:-1] != 32) | _IS_MARK[data[1:]] & _IS_LETTER[data[:-1]])
    ends = np.zeros(len(data) + 1, bool)
    ends[offsets] = True
    last = space[1:-1] & space[:-2] & ~space[2:] & ~ends[2:-1]
    starts[1:-2] |= last
    return np.flatnonzero(starts | ends)


class Encoder:
    """Encodes whole texts, as the tokenizer does without adding special tokens.

    A byte-level tokenizer never lets a token cross from one word to the next
    " word", so the ids of a text are those of its parts one after the other.
    Parts in use are encoded once.  Texts that spell out a special token, and
    all texts of other tokenizers, are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        parts = json.loads(self.tokenizer.to_str())
        split = parts["pre_tokenizer"] or {}
        self.by_part = (parts["normalizer"] is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.bytes = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; null counts as empty."""
        ids, whole, wide, plain = [b""] * len(texts), [], [], []
        for k, t in enumerate(texts):
            if t:
                kind = (whole if not self.by_part or any(token in t for token in self.special)
                        else wide if not t.isascii() and any(c in t for c in _WIDE_SPACES) else plain)
                kind.append(k)
        for k, found in zip(whole, self.tokenizer.encode_batch([texts[k] for k in whole], add_special_tokens=False)):
            ids[k] = np.array(found.ids, "<u4").tobytes()
        for k in wide:
            parts = [part.encode() for part in _PARTS.findall(texts[k])]
            self._remember([part for part in set(parts) if part not in self.known])
            ids[k] = b"".join(map(self.known.__getitem__, parts))
        if plain:
            for k, found in zip(plain, self._encode_plain([texts[k].encode() for k in plain])):
                ids[k] = found
        if self.bytes > GENERATION_BYTES:
            self.known, self.older, self.bytes = {}, self.known, 0
        return ids

    def _encode_plain(self, texts: list[bytes]) -> list[bytes]:
        """Ids of texts without wide white space: each distinct part is looked up once for all of them."""
        joined = b"".join(texts)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        starts = part_starts(np.frombuffer(joined, np.uint8), offsets)
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(joined)]).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        self._remember([part for part in distinct if part not in self.known])
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary()).take(parts.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, offsets)].tolist()
        found = memoryview(ids.buffers()[2])
        return [bytes(found[a:b]) for a, b in zip(at, at[1:])]

    def _remember(self, missing: list[bytes]) -> None:
        """Take words over from the older generation, or encode them."""
        self.known.update((part, self.older[part]) for part in missing if part in self.older)
        self._learn([part.decode() for part in missing if part not in self.older])
        self.bytes += sum(_WORD_BYTES + len(part) + len(self.known[part]) for part in missing)

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts many at a time, one to a line, and split the ids at the newlines."""
        encode = self.tokenizer.encode_batch_fast
        blank = [p for p in parts if p.isspace()]
        for part, e in zip(blank, encode(blank, add_special_tokens=False)):
            self.known[part.encode()] = np.array(e.ids, "<u4").tobytes()
        words = [p for p in parts if not p.isspace()]
        newline = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        for i in range(0, len(words), _JOINED_WORDS):
            some = words[i:i + _JOINED_WORDS]
            ids = np.array(encode(["\n".join(some)], add_special_tokens=False)[0].ids, "<u4")
            joined, ends = ids.tobytes(), [*np.flatnonzero(ids == newline).tolist(), len(ids)]
            if len(ends) != len(some):
                raise ValueError("the tokenizer does not keep lines apart")
            start = 0
            for word, end in zip(some, ends):
                self.known[word.encode()] = joined[4 * start:4 * end]
                start = end + 1


@cache
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and file."""
    return Encoder(path)
