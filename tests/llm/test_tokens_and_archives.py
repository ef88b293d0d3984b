"""Token ids, token files and web archives: comparison with the public libraries and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from retail_spark.llm import byte_pair, token_files, web_archive
from retail_spark.llm.common import tokenizer_file

TEXTS = [None, "", " ", "\n\n", "Hello, world. It's 4.0!", "naïve  Ñandú\tİstanbul ΣΑΣ", "a" * 5000, "漢字 🎉 é x",
         "word, word. Word!! ., ,.", "tail ", "<|endoftext|> a", "word " * 20_000]
ROWS = [*enumerate(TEXTS), (3, "repeated id"), (-7, "first")]


def test_prefix_tables_encode_as_the_library_does(spark):
    vocabulary = tokenizer_file(byte_pair.VOCABULARY)
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pair.read_ranks(vocabulary))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    encoded = byte_pair.encode_texts(docs, vocabulary)
    found = sorted((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in byte_pair.decode_ids(encoded, vocabulary).collect())
    assert found == sorted((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS)
    assert byte_pair.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_appends_and_edits_equal_a_fresh_encoding():
    pairs = byte_pair.BytePairs(byte_pair.read_ranks(tokenizer_file(byte_pair.VOCABULARY)))
    rng = random.Random(8)
    for _ in range(150):
        data, new = (bytes(rng.choices(b"abehtinors", k=rng.randrange(n))) for n in (300, 9))
        encoding = byte_pair.PrefixEncoding(pairs, data)
        start = rng.randint(0, len(data))
        end = rng.randint(start, len(data))
        encoding.replace(start, end, new)
        encoding.append(b"thing")
        assert encoding.data == data[:start] + new + data[end:] + b"thing"
        assert encoding.tokens() == pairs.merged(encoding.data)


def test_token_files_hold_the_library_ids_in_order(spark, tmp_dir):
    vocabulary = tokenizer_file(token_files.VOCABULARY)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    docs = spark.createDataFrame([(None, "no id"), *ROWS], "doc_id long, text string")
    token_files.write_token_files(docs, vocabulary, f"{tmp_dir}/tokens")
    rows = sorted(token_files.read_token_files(spark, f"{tmp_dir}/tokens").collect(), key=lambda r: r["start"])
    assert [r["id"] for r in rows] == [None, *sorted(i for i, _ in ROWS)]
    found = sorted((r["id"] or 99, zlib.crc32(bytes(r["ids"]))) for r in rows)
    ids = [(i or 99, library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in [(None, "no id"), *ROWS]]
    assert found == sorted((i, zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()


def test_no_documents_make_readable_token_files(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file(token_files.VOCABULARY), f"{tmp_dir}/none")
    assert token_files.read_token_files(spark, f"{tmp_dir}/none").count() == 0


def test_archives_are_read_record_by_record(spark, tmp_dir):
    pages = [(5, "http://a/x y\r\nX: 1", "<p>one</p>"), (2, None, "<p>one</p>"), (9, "http://b", None), (8, "", ""),
             (None, "http://c", "<p>one</p>"), (1, "http://d", "WARC/1.1\r\n\r\n" * 9), (3, "http://e", "ü" * 90_000)]
    listing = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                         f"{tmp_dir}/streams")
    index = web_archive.normalise_archives(listing.select("file").distinct(), f"{tmp_dir}/records",
                                           web_archive.repeated_payloads(listing))
    found = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["refers_to"])
             for r in web_archive.read_pages(index).collect()}
    digest = {i: web_archive.payload_digest((html or "").encode()) for i, _, html in pages}
    first = {5: 2, 9: 8}
    assert found == {i: (len((html or "").encode()), digest[i], first.get(i)) for i, _, html in pages}
    plain = web_archive.normalise_archives(listing.select("file").distinct(), f"{tmp_dir}/plain")
    assert {r["record_type"] for r in plain.collect()} == {"response"}
