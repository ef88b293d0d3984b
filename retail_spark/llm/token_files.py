"""Binary files of token ids for training, with random access to short documents.

Layout of a folder:

- ``dictionary``: a zstandard dictionary trained on serialized id arrays;
- ``shard-*.tokens``: a header (magic bytes, bytes for each id, SHA-256 of the
  dictionary), then one zstandard frame for each document in ascending id order;
- ``index``: a Parquet table with each document's file, offset, length and number
  of tokens, and the running number of tokens within its shard.

Every attempt of a task writes a file of its own, and only those of the attempts
that Spark committed are in the index. A lost executor therefore leaves at most a
file that nothing refers to.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.llm.common import create_file, map_batches, open_file, stored, table, tokenizer_file
from retail_spark.operators.buckets import quantile_bounds, with_bucket
from retail_spark.operators.sampling import uniform
from retail_spark.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
WORD_END = "</w>"
MAGIC = b"TOKENS01"
DICTIONARY_BYTES = 64 << 10
DICTIONARY_DOCS = 1000
LONGEST_SAMPLE = 16 << 10
CACHED_WORDS = 1_500_000


class WordEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary that never joins characters across blanks.

    Such a text's ids are those of its blank-separated parts in order. Each part is
    encoded once and remembered, up to a fixed number of parts.
    """

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a NULL text has none."""
        blanks = pc.replace_substring(texts.fill_null(""), "\n", " ")
        split = pc.split_pattern(blanks, " ")
        parts = split.flatten().dictionary_encode()
        ids = self._ids(parts.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // array(self.kind).itemsize
        pool, place = np.frombuffer(b"".join(ids), self.kind), parts.indices.to_numpy()
        # Each part's ids start at ``first`` in the pool and end up behind those of the parts before it.
        first, size = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.cumsum(size)
        found = pool[np.repeat(first - ends + size, size) + np.arange(size.sum())]
        texts_end = np.cumsum(pc.list_value_length(split).to_numpy())
        return np.split(found, ends[texts_end - 1][:-1]) if len(texts) else []

    def _ids(self, parts: list[str]) -> list[bytes]:
        new = [part for part in parts if part not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = parts
        stems = {part: _stem(part) for part in new}
        unknown = {stem for stem, _ in stems.values()} | {sign for _, sign in stems.values()}
        unknown.difference_update(self.known)
        words = list(filter(str.isalpha, unknown))
        self._learn(list(unknown.difference(words)))
        for start in range(0, len(words), 5000):
            self._learn_words(words[start:start + 5000])
        for part, (stem, sign) in stems.items():
            self.known[part] = self.known[stem] + self.known[sign] if sign else self.known[stem]
        return list(map(self.known.__getitem__, parts))

    def _learn(self, parts: list[str]) -> None:
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False), strict=True):
            self.known[part] = array(self.kind, found.ids).tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Encode many words as one text, which is faster, and cut it where tokens close a word."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, self.kind)
        ends = np.flatnonzero(self.closing[ids]) + 1
        if len(ends) != len(words):
            return self._learn(words)
        data, ends = ids.tobytes(), ends * ids.itemsize
        for word, start, end in zip(words, [0, *ends.tolist()], ends.tolist(), strict=False):
            self.known[word] = data[start:end]


def _stem(part: str) -> tuple[str, str]:
    """A part as the vocabulary sees it: in lower case, and a closing comma or full stop behind a word by itself."""
    if part.isascii():
        part = part.lower()
    return (part[:-1], part[-1]) if part[-1:] in {",", "."} and part[-2:-1].isalnum() else (part, "")


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(vocabulary)


def _serialized(docs: DataFrame, vocabulary: bytes, end_id: int,
                finish: Callable[[], Callable[[bytes], bytes]]) -> DataFrame:
    """(id, n_tokens, data): each text's ids with the end id, through the function that ``finish`` makes for a task."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, done = _encoder(shared.value), finish()
        end = array(encoder.kind, [end_id]).tobytes()
        for batch in batches:
            arrays = [ids.tobytes() + end for ids in encoder.encode(batch.column(1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(a) // len(end) for a in arrays], pa.int64()),
                pa.array([done(a) for a in arrays], pa.binary())], ["id", "n_tokens", "data"])

    return map_batches(docs, encode, "id long, n_tokens long, data binary")


def train_dictionary(docs: DataFrame, vocabulary: bytes, end_id: int, sample_docs: int = DICTIONARY_DOCS) -> bytes:
    """A zstandard dictionary from the id arrays of about ``sample_docs`` (id, text) rows of up to 16 KiB each.

    The sample is spread over all rows and bounds what reaches the driver; it affects
    only how small the files get. With too few rows to train on, the arrays themselves are the dictionary.
    """
    share = sample_docs / max(docs.count(), 1)
    sample = docs.filter(uniform(2, "dictionary", "id") < share)
    arrays = _serialized(sample, vocabulary, end_id, lambda: bytes).filter(F.length("data") <= LONGEST_SAMPLE)
    samples = [bytes(r["data"]) for r in arrays.select("data").limit(2 * sample_docs).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, vocabulary: bytes, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_OF_DOCUMENT) -> None:
    """Encode every row's whole text and write it to new files in ``folder``, in ascending id order.

    A NULL or empty text is the end id alone. Rows without an id come first, and rows
    that repeat an id stand side by side.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    dictionary = train_dictionary(texts, vocabulary, end_id)
    with create_file(f"{folder}/dictionary") as f:
        f.write(dictionary)

    def compressor() -> Callable[[bytes], bytes]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        return zstandard.ZstdCompressor(level=3, dict_data=known).compress

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = quantile_bounds(texts, "id", shards, rel_error=0.1 / shards)
    frames = with_bucket(_serialized(texts, vocabulary, end_id, compressor), "id", bounds, "shard")
    width = array(_encoder(vocabulary).kind).itemsize
    header = MAGIC + bytes([width]) + hashlib.sha256(dictionary).digest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, file, name, before = None, None, "", 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if file is None or row["shard"] != shard:
                    if file:
                        file.close()
                    shard, before = row["shard"], 0
                    name = f"shard-{shard + 1:06d}-{uuid.uuid4().hex}.tokens"
                    file = create_file(f"{folder}/{name}")
                    file.write(header)
                rows.append({"id": row["id"], "shard": shard, "file": name, "offset": file.tell(),
                             "length": len(row["data"]), "n_tokens": row["n_tokens"], "before": before})
                file.write(row["data"])
                before += row["n_tokens"]
            yield pa.RecordBatch.from_pylist(rows, schema=index)
        if file:
            file.close()

    index = pa.schema([("id", pa.int64()), ("shard", pa.int32()), ("file", pa.string()), ("offset", pa.int64()),
                       ("length", pa.int64()), ("n_tokens", pa.int64()), ("before", pa.int64())])
    placed = frames.repartition(shards, "shard").sortWithinPartitions("shard", "id")
    map_batches(placed, write, "id long, shard int, file string, offset long, length long, n_tokens long, before long") \
        .write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids) of every document in ``folder``.

    ``start`` is the number of tokens in all documents before it, and ``ids`` holds
    its ids as little-endian unsigned 32-bit integers.
    """
    with open_file(f"{folder}/dictionary") as f:
        dictionary = f.read()
    width_at, header = len(MAGIC), len(MAGIC) + 33

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        expand = zstandard.ZstdDecompressor(dict_data=known).decompress
        name, file, kind = None, None, None
        for batch in batches:
            ids = []
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")),
                                            strict=True):
                if path != name:
                    name, file = path, open_file(f"{folder}/{path}")
                    start = file.read(header)
                    if start[:width_at] != MAGIC or start[width_at + 1:] != hashlib.sha256(dictionary).digest():
                        raise ValueError(f"{path} was not written with this folder's dictionary")
                    kind = f"<u{start[width_at]}"
                file.seek(offset)
                ids.append(np.frombuffer(expand(file.read(length)), kind).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "start", "n_tokens")]
                                             + [pa.array(ids, pa.binary())], ["id", "start", "n_tokens", "ids"])

    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(totals.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first")),
                    "shard-starts")
    placed = index.join(starts, "shard").withColumn("start", F.col("first") + F.col("before"))
    return map_batches(placed.select("id", "start", "n_tokens", "file", "offset", "length"), read,
                       "id long, start long, n_tokens long, ids binary", rows=500)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as token files, read them back, and return each document's place and checksum."""
    folder = scratch_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY, tokenizer_dir), folder)
    return read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                                  F.crc32("ids").alias("ids_crc32"))
