"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

In a byte-pair encoding, the last token of each prefix of a text is unique: it is
the one token that ends there and may follow the last token of the prefix before
it. Storing that token for each prefix makes the encoding of every prefix known,
so bytes can be appended without touching what is there, and an edit only
re-encodes what follows it.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.common import list_array, map_batches, table, text_bytes, tokenizer_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Words with the blank before them, numbers, other signs, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000
CACHED_PAIRS = 400_000


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 bytes and an id; lower ids merge first."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


class BytePairs:
    """A vocabulary with what encoding needs: which tokens can occur, and which can follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=0)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.usable = {token: rank for token, rank in ranks.items() if self.merged(token) == [rank]}
        self.follows: dict[int, bool] = {}

    def merged(self, piece: bytes) -> list[int]:
        """The encoding by its definition: merge the neighbours whose union has the lowest id until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 62), i) for i in range(len(parts) - 1))
            if rank == 1 << 62:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def can_follow(self, before: int, token: int) -> bool:
        pair = before << 32 | token
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) >= CACHED_PAIRS:
                self.follows.clear()
            known = self.follows[pair] = self.merged(self.tokens[before] + self.tokens[token]) == [before, token]
        return known


class PrefixEncoding:
    """The encoding of a byte string that can be extended and edited.

    ``last[i]`` is the last token of the first i + 1 bytes.
    """

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        start, self.data = len(self.data), self.data + more
        data, last, pairs, token_of = self.data, self.last, self.pairs, self.pairs.usable.get
        for end in range(start + 1, len(data) + 1):
            for begin in range(max(0, end - pairs.longest), end):
                token = token_of(data[begin:end])
                if token is not None and (begin == 0 or pairs.can_follow(last[begin - 1], token)):
                    last.append(token)
                    break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``.

        Prefixes up to ``start`` keep their tokens. Behind the edit, encoding stops
        once it has met the old tokens for as many bytes as the longest token has:
        from there on every choice is the same as before.
        """
        old, tail = self.last[end:], self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new)
        same = 0
        for i in range(len(tail)):
            self.append(tail[i:i + 1])
            fits = len(self.pairs.tokens[old[i]]) <= i + 1
            same = same + 1 if fits and self.last[-1] == old[i] else 0
            if same >= self.pairs.longest:
                self.data += tail[i + 1:]
                self.last += old[i + 1:]
                break

    def tokens(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.pairs.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes texts piece by piece; the newest pieces are remembered, up to a fixed number."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        self.pairs = BytePairs(read_ranks(vocabulary))
        self.split = regex.compile(pattern).findall
        self.pieces: dict[str, bytes] = {}
        self.token_bytes = pa.array([self.pairs.tokens.get(i) for i in range(max(self.pairs.tokens, default=-1) + 1)],
                                    pa.binary())

    def piece(self, piece: str) -> bytes:
        """Ids of one piece as 32-bit integers; a piece that is a token itself is that token."""
        data = piece.encode()
        whole = self.pairs.ranks.get(data)
        ids = [whole] if whole is not None else PrefixEncoding(self.pairs, data).tokens()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        known, out = self.pieces, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= CACHED_PIECES:
                    known.clear()
                ids = self.piece(piece)
                if len(piece) <= 64:
                    known[piece] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """The bytes of each list of ids; NULL for a NULL list."""
        tokens = self.token_bytes.take(ids.flatten())
        sizes = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False))]).astype(int)
        joined = b"" if not len(tokens) else pc.binary_join(
            pa.ListArray.from_arrays(pa.array([0, len(tokens)], pa.int32()), tokens), b"")[0].as_py()
        ends = sizes[np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())]
        return [joined[start:end] if known else None
                for start, end, known in zip([0, *ends.tolist()], ends.tolist(), ids.is_valid().to_pylist(), strict=False)]


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes, pattern: str) -> Encoder:
    """One encoder for each Python worker, kept from task to task."""
    return Encoder(vocabulary, pattern)


def encode_texts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(id, ids): the token ids of each row's whole text; a NULL or empty text has none.

    ``vocabulary`` is the content of a rank file. Each match of ``pattern`` is encoded
    on its own, without special tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for batch in batches:
            ids = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(ids, pa.int32())], [id_col, "ids"])

    source = docs.select(id_col, F.col(text_col).cast("string"))
    return map_batches(source, encode, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>",
                       rows=250)


def decode_ids(encoded: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``decoded``: the bytes that ``ids`` stand for. NULL ids have NULL bytes. A column of that name is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    rest = encoded.drop("decoded")
    at = rest.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(encoder.decode(batch.column(at)), pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return map_batches(rest, decode, rest.withColumn("decoded", F.lit(None).cast("binary")).schema, rows=250)


def byte_pair_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token counts and digests of the ids and of the decoded bytes."""
    vocabulary = tokenizer_file(VOCABULARY, tokenizer_dir)
    encoded = encode_texts(table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
