"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

#: White space as the tokenizers' byte-level splitter sees it (Python also counts \x1c-\x1f).
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_MARKS = ".,;:!?"


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level one in ``$TOKENIZER_DIR``.

    The file is read where the job is planned and its text (1 to 2 MB) travels with the tasks,
    so executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
              encoding="utf-8") as file:
        return file.read()


class _Chunks(dict):
    """Ids of each chunk of a text, as little-endian 32-bit integers.

    A key stands for the chunk with one space before it. Chunks with no or other white space
    before them are in ``parts``, by their exact text. Each is put together from the ids of its
    word and marks. Both are emptied when they reach their limits, ``limit`` chunks and a quarter as
    many parts.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit, self.parts = encode, limit, {}

    def __missing__(self, key: str) -> bytes:
        if not key or key[0].isspace():
            raise KeyError(key)
        if key.isalpha():
            ids = self.encode(" " + key)
        else:
            first, *rest = _CHUNK.findall(key)  # more than one if there is a line break inside
            word = first.rstrip(_MARKS)
            if rest:
                ids = self[first] + b"".join(map(self.exact, rest))
            elif word != key and word and word[-1].isalnum():
                ids = self[word] + self.exact(key[len(word):])
            else:
                ids = self.encode(" " + key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = ids
        return ids

    def exact(self, chunk: str) -> bytes:
        """Ids of a chunk that may or may not begin with white space."""
        ids = self.parts.get(chunk)
        if ids is None:
            word = chunk.rstrip(_MARKS)
            if word != chunk and word and word[-1].isalnum():
                return self.exact(word) + self.exact(chunk[len(word):])
            ids = self.encode(chunk)
            if len(chunk) <= 64:
                if len(self.parts) >= self.limit // 4:
                    self.parts.clear()
                self.parts[chunk] = ids
        return ids


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: printable ones stand for
    themselves, and the others follow from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class Encoder:
    """Encodes whole texts exactly as the tokenizer does, without adding special tokens.

    A byte-level tokenizer always cuts where white space follows other characters, so the
    chunks between those places are encoded alone and their ids remembered. A text that holds an added
    token such as an end mark, or any other kind of tokenizer, is encoded in one call.
    """

    def __init__(self, spec: str, remember: int = 1_000_000):
        tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self.added = [token["content"] for token in parts.get("added_tokens") or ()]
        split = parts.get("pre_tokenizer") or {}
        self.by_chunk = (parts.get("normalizer") is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.size = tokenizer.get_vocab_size()

        model, letters = tokenizer.model, _byte_letters()

        def encode(text: str) -> bytes:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()

        def encode_chunk(chunk: str) -> bytes:
            if not chunk.lstrip(" ").isalpha() or chunk.startswith("  "):
                return encode(chunk)
            # A word is never cut further, so that the merges alone decide.
            word = (chunk.replace(" ", letters[32]) if chunk.isascii()
                    else chunk.encode().decode("latin-1").translate(letters))
            return struct.pack(f"<{len(found := model.tokenize(word))}I", *[t.id for t in found])

        self._encode = encode
        self._chunks = _Chunks(encode_chunk, remember)

    def __call__(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if not self.by_chunk or any(token in text for token in self.added):
            return self._encode(text)
        first, *rest = text.split(" ")
        chunks = self._chunks
        try:
            return (chunks.exact(first) if first else b"") + b"".join(map(chunks.__getitem__, rest))
        except KeyError:  # runs of white space hold more than the one space
            return b"".join(map(chunks.exact, _CHUNK.findall(text)))


@lru_cache(maxsize=2)
def _shared(digest: str, spec: str) -> Encoder:
    return Encoder(spec)


def encoder(spec: str) -> Encoder:
    """The encoder for a tokenizer file's text, shared by the tasks of one Python process."""
    return _shared(hashlib.md5(spec.encode()).hexdigest(), spec)
