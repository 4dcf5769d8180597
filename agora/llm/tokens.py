"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded by ``tiktoken`` inside Arrow batches on the executors. A
long text is first cut at *safe boundaries*, places where the split pattern
always starts a new match, so that the ids of the parts joined together are
the ids of the whole text and no single call sees an unbounded text.
Decoding goes back through raw bytes, never through a lossy string.

Defined results: a null text is encoded as the empty text (no ids); repeated
rows each give a row; columns other than the two named ones are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts of more characters than this are cut before they are encoded.
LONG_TEXT = 50_000


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


# A space between two visible characters always starts a match: no class of
# the pattern reaches over it from the left, and it belongs to what follows.
_SAFE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
_MATCH = regex.compile(SPLIT_PATTERN)


def safe_parts(text: str, longest: int = LONG_TEXT) -> Iterator[str]:
    """Cut ``text`` into parts that encode independently, each about ``longest`` characters.

    A stretch without any safe space (one endless word, a flood of blank
    characters) is handed out match by match instead.
    """
    start = 0
    while len(text) - start > longest:
        found = _SAFE_SPACE.search(text, start + longest)
        end = found.start() if found else len(text)
        if end - start <= 2 * longest:
            yield text[start:end]
        else:
            yield from (match.group() for match in _MATCH.finditer(text[start:end]))
        start = end
    if start < len(text):
        yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Token ids of a whole text, without special tokens."""
    if not text:
        return []
    if len(text) <= LONG_TEXT:
        return encoding.encode_ordinary(text)
    return [token for part in safe_parts(text) for token in encoding.encode_ordinary(part)]


def local_copy(path: str) -> str:
    """The path itself where it exists, else the copy that Spark's ``addFile`` distributed."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def round_trip_digests(documents: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and report digests of both.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes), so that two
    corpora or two vocabularies can be compared without storing the ids.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(local_copy(ranks_path))
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for value in batch.column(1):
                ids = encode(encoding, value.as_py())
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        digest, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
