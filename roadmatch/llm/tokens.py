"""Token ids of texts by pre-token, with a bounded cache of the pieces already encoded.

The byte-pair tokenizers used here never merge across pre-tokens, and a space that a
visible character follows always starts a new pre-token. A text can therefore be cut at
such spaces and each part encoded once and looked up afterwards. The ids equal those of
encoding the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of byte-level byte-pair vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries of each of an encoder's two caches, by default: over 100 MB.
CACHED_PIECES = 600_000

_SPACE_BEFORE_GAP = re.compile(r" (?!\S)")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def byte_characters() -> list[str]:
    """The visible character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    characters from code point 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


_TO_CHARACTERS = dict(enumerate(byte_characters()))


def visible(piece: str) -> str:
    """The byte-mapped form of a piece of text."""
    if piece.isascii() and piece.isprintable():
        return piece.replace(" ", _TO_CHARACTERS[32])
    return piece.encode("utf-8").decode("latin-1").translate(_TO_CHARACTERS)


class Known(dict):
    """A cache that fills itself with ``make`` and is emptied at ``limit`` entries."""

    def __init__(self, make: Callable[[str], bytes], limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


class PieceEncoder:
    """Encodes texts to little-endian id bytes, one pre-token at a time.

    ``encode_piece`` gives the ids of one pre-token. ``lead`` is put before each part that
    followed a space; it is empty for tokenizers that drop white space. ``normalise`` runs
    on each part first. The two caches are emptied at ``cache_size`` entries.
    """

    def __init__(
        self,
        encode_piece: Callable[[str], list[int]],
        pattern: str = BYTE_LEVEL_PATTERN,
        lead: str = " ",
        normalise: Callable[[str], str] | None = None,
        width: str = "<u4",
        cache_size: int = CACHED_PIECES,
    ):
        self.normalise, self.width = normalise, width
        self.findall = regex.compile(pattern).findall
        to_bytes = np.dtype(width).type(0).nbytes
        self.pieces = Known(lambda piece: b"".join([i.to_bytes(to_bytes, "little") for i in encode_piece(piece)]), cache_size)
        self.parts = Known(lambda part: self._encode(lead + part), cache_size)

    def _encode(self, part: str) -> bytes:
        if self.normalise:
            part = self.normalise(part)
        return b"".join([self.pieces[x] for x in self.findall(part)])

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text counts as empty."""
        if not text:
            return b""
        first, *rest = _SPACE_BEFORE_WORD.split(text) if _SPACE_BEFORE_GAP.search(text) else text.split(" ")
        parts = self.parts
        return self._encode(first) + b"".join([parts[x] for x in rest])


@lru_cache(maxsize=4)
def tokenizer_encoder(path: str, cache_size: int = CACHED_PIECES) -> PieceEncoder:
    """Encoder for a ``tokenizers`` file of a byte-pair model, kept for the life of the process.

    Supports byte-level tokenizers without normaliser, and those that drop white space and
    split by a pattern of their own. The ids are those of ``encode`` without special tokens;
    the strings of special tokens in a text are ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    width = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def encode_piece(piece: str) -> list[int]:
        return [t.id for t in model.tokenize(visible(piece))]

    before = spec["pre_tokenizer"]
    if before["type"] == "ByteLevel" and not spec["normalizer"] and not before["add_prefix_space"]:
        return PieceEncoder(encode_piece, width=width, cache_size=cache_size)
    steps = before.get("pretokenizers", [])
    if [x["type"] for x in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
        normalise = tokenizer.normalizer.normalize_str
        if [x["type"] for x in spec["normalizer"].get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]:
            # the same for Latin letters, without a call into the library; white space is dropped later
            return PieceEncoder(
                encode_piece,
                steps[0]["pattern"]["Regex"],
                "",
                lambda x: normalize("NFC", x).lower() if not x or max(x) < "\u0250" else normalise(x),
                width,
                cache_size,
            )
        return PieceEncoder(encode_piece, steps[0]["pattern"]["Regex"], "", normalise, width, cache_size)
    raise ValueError(f"{path}: neither a byte-level tokenizer nor one that splits by pattern and drops white space")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def map_texts(docs: DataFrame, key: str, text: str, schema: str, each: Callable[[Iterator], Iterator]) -> DataFrame:
    """Run ``each`` over the Arrow batches of a key and a text column, named ``key`` and ``text`` there."""
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(each, schema)


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch from columns given as Arrow arrays, numpy arrays or lists."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
