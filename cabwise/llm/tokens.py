"""Token ids of whole texts, as little-endian unsigned 32-bit bytes."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Where byte-level vocabularies split a text before they merge bytes: contractions, words, numbers, symbols, blanks.
BYTE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A run of blanks too long for the pattern above, which is encoded in pieces of this length.
LONG_BLANKS = 100_000
#: Longer chunks are encoded anew each time, so the cache holds short strings only.
LONGEST_CACHED = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with one tokenizer file of the ``tokenizers`` library.

    Some tokenizers drop white space and split words from punctuation before they
    look up ids.  A text then has the ids of its blank-separated chunks, one after
    another.  Chunks repeat across texts, so their ids are kept (up to ``cached``
    chunks, then the cache starts over).  With any other tokenizer the whole text is
    encoded at once.
    """

    def __init__(self, path: str, cached: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = t = Tokenizer.from_file(path)
        probe = t.normalizer.normalize_str("aB,\tc \n.") if t.normalizer else "aB,\tc \n."
        pieces = [x for x, _ in t.pre_tokenizer.pre_tokenize_str(probe)] if t.pre_tokenizer else []
        self._by_chunk = pieces == ["ab", ",", "c", "."]
        self._cached = cached
        self._ids: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def __call__(self, texts: list[str]) -> list[bytes]:
        return [self._joined(text) for text in texts] if self._by_chunk else self._encode(texts)

    def _chunk(self, chunk: str) -> bytes:
        """Plain words go straight to the vocabulary model; normalising leaves them as they are but for case.

        Beyond Latin-1 some letters become a letter and a mark, which would join what follows.
        """
        if chunk[-1] in ".,;:!?" and chunk[:-1].isalpha() and chunk[-2] < "\u0100":
            return self._kept(chunk[:-1]) + self._kept(chunk[-1])
        if chunk.isascii() and chunk.isalpha():
            return array("I", [x.id for x in self.tokenizer.model.tokenize(chunk.lower())]).tobytes()
        return self._encode([chunk])[0]

    def _kept(self, chunk: str) -> bytes:
        if (ids := self._ids.get(chunk)) is None:
            ids = self._chunk(chunk) if len(chunk) > 1 else self._encode([chunk])[0]
            if len(chunk) <= LONGEST_CACHED:
                self._ids[chunk] = ids
        return ids

    def _joined(self, text: str) -> bytes:
        chunks, ids = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "), self._ids
        try:
            return b"".join(map(ids.__getitem__, chunks))
        except KeyError:
            pass
        once = {}
        if len(ids) > self._cached:
            ids.clear()
            ids[""] = b""
        for x in set(chunks).difference(ids):
            (ids if len(x) <= LONGEST_CACHED else once)[x] = self._chunk(x)
        return b"".join([once[x] if x in once else ids[x] for x in chunks])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of ``path``, loaded once per Python process."""
    return TextEncoder(path)


class ByteTokenizer:
    """Byte-level tokenizer of a rank file: one line for each token, its bytes in base64 and its id.

    ``mark`` is a control string with the id after the last one of the file.
    """

    def __init__(self, path: str, mark: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {mark: max(ranks.values()) + 1}
        self._coder = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._sizes = np.zeros(len(ranks) + 1, np.int64)
        for token, rank in (ranks | {mark.encode(): special[mark]}).items():
            self._sizes[rank] = len(token)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``text`` and the edges of its tokens in UTF-8 bytes, one more than ids."""
        found = [self._coder.encode_to_numpy(part, allowed_special="all") for part in self._parts(text)]
        ids = found[0] if len(found) == 1 else np.concatenate(found)
        return ids, np.concatenate([[0], np.cumsum(self._sizes[ids])])

    @staticmethod
    def _parts(text: str) -> list[str]:
        """``text`` itself, or cut where a very long run of blanks begins, within it and where it ends."""
        parts = []
        for part in re.split(rf"((?<!\s)\s{{{LONG_BLANKS},}})", text):
            size = LONG_BLANKS if part[:1].isspace() else max(len(part), 1)
            parts += [part[at : at + size] for at in range(0, len(part), size)]
        return parts or [text]

    def decode(self, ids: list[int]) -> str:
        return self._coder.decode_bytes(ids).decode()


@lru_cache(maxsize=2)
def byte_tokenizer(path: str, mark: str) -> ByteTokenizer:
    """The byte-level tokenizer of ``path``, loaded once per Python process."""
    return ByteTokenizer(path, mark)


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """One list of int32 ids per entry."""
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def ids_crc32(ids: pa.ListArray) -> pa.Array:
    """Unsigned CRC-32 of each list's ids as little-endian 32-bit integers."""
    ends = ids.offsets.to_numpy()
    data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
