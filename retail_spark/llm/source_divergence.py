"""How the words of a corpus's sources differ, within each language.

Every (language, source) group gives each common term of its language a share, in whole
billionths with one added to each count. A pair of groups diverges by the sum of
``(p - q)^2 / q`` over all terms.

Terms of a language are kept in blocks of a term-major index: for each term, the groups
that use it. In a block, each group scatters its terms through the index into a dense
array with a place for every peer, so pairs of postings are never rows of their own. Most
terms are used by few groups. The array therefore starts from what a pair of unused terms
gives, and only what a used term changes is added.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.llm.common import map_batches, stored, table, text_bytes
from retail_spark.operators.joins import broadcast_if_small

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
BLOCK_POSTINGS = 1 << 20
HELD_TERMS = 400_000
TEXT_SLICE = 1 << 20

# Letters of ASCII in lower case and all bytes of other characters form terms; everything else parts them.
FOLDED = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded number at a time."""
    folded, start = text.translate(FOLDED), 0
    while start < len(folded):
        end = folded.find(b" ", start + TEXT_SLICE)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term in each group.

    Every group also has a row without a term. Tasks add up their counts before they are shuffled, and all rows
    of one term in one language are in the same partition.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in found.items():
                terms = [None, *n]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *n.values()], pa.int64()),
                    pa.array([0, *(documents[t] for t in n)], pa.int64())], ["lang", "source", "term", "n", "docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n, documents = found[lang, source]
                seen: set[bytes] = set()
                for terms in terms_of(text):
                    n.update(terms)
                    seen.update(terms)
                documents.update(seen)
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from rows()
        yield from rows()

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"))]
    text = F.coalesce(text_bytes(text_col), F.lit(b"")).alias("text")
    parts = map_batches(docs.select(*named, text), count, "lang string, source string, term string, n long, docs long")
    return (parts.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: str, words: str, terms: str) -> Column:
    """Billionths of the words that a term has with one added to each count, and one more. Exact for any count."""
    return F.expr(f"1 + (CAST({count} + 1 AS DECIMAL(28,0)) * {SCALE}) div CAST({words} + {terms} AS DECIMAL(28,0))")


def divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _diverging(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def accumulate(starts: np.ndarray, peers: np.ndarray, shares: np.ndarray, unused: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each group, what the terms of a block add to its divergence from every peer, beyond that of unused terms.

    The groups of term ``t`` are ``peers[starts[t]:starts[t + 1]]``, with their ``shares`` of it. ``unused``
    is the share that each group gives to a term without occurrences.
    """
    term = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    by_group = np.argsort(peers, kind="stable")
    edges = np.searchsorted(peers[by_group], np.arange(len(unused) + 1))
    # Terms that only the peer uses: equal shares of one peer are worked out once.
    used, times = np.unique(np.stack([peers, shares]), axis=1, return_counts=True)
    for group, own in enumerate(unused):
        total = np.zeros(len(unused), np.int64)
        np.add.at(total, used[0], times * (_diverging(own, used[1]) - _diverging(own, unused[used[0]])))
        mine = by_group[edges[group]:edges[group + 1]]
        # Terms that only this group uses.
        for p, n in zip(*np.unique(shares[mine], return_counts=True)):
            total += n * (_diverging(p, unused) - _diverging(own, unused))
        # Terms that both use: through the index to all groups of each of its terms.
        for part in np.array_split(mine, len(mine) // 4096 + 1):
            sizes = starts[term[part] + 1] - starts[term[part]]
            at = np.arange(sizes.sum()) + np.repeat(starts[term[part]] - np.cumsum(sizes) + sizes, sizes)
            p, q, peer = np.repeat(shares[part], sizes), shares[at], peers[at]
            np.add.at(total, peer, _diverging(p, q) - _diverging(p, unused[peer]) - _diverging(own, q)
                      + _diverging(own, unused[peer]))
        yield group, total


def _pair_sums(postings: DataFrame, langs: DataFrame, groups: int) -> DataFrame:
    """(lang, place, peer, added): the sums of ``accumulate`` over all blocks."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                index, unused = batch.column(1)[i].values, batch.column(2)[i].values.to_numpy()
                sizes = index.field(0).value_lengths().to_numpy()
                peers, shares = (index.field(k).flatten().to_numpy() for k in (0, 1))
                for group, total in accumulate(np.append(0, np.cumsum(sizes)), peers, shares, unused):
                    at = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column(0)[i].as_py()] * len(at), pa.string()), pa.array(np.full(len(at), group)),
                        pa.array(at), pa.array(total[at])], ["lang", "place", "peer", "added"])

    terms = postings.groupBy("lang", "term", "blocks").agg(F.collect_list(F.struct("place", "p")).alias("rows"))
    blocks = (terms.groupBy("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"))
              .agg(F.collect_list(F.struct(F.col("rows.place").alias("places"), F.col("rows.p").alias("shares"))).alias("index")))
    unused = langs.select("lang", F.col("peers.p0").alias("unused"))
    met = blocks.join(broadcast_if_small(unused, groups), "lang").select("lang", "index", "unused")
    return (map_batches(met, scatter, "lang string, place long, peer long, added long", rows=1)
            .groupBy("lang", "place", "peer").agg(F.sum("added").alias("added")))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of ``docs`` with one language and source.

    Rows of part ``pair`` have the divergence from each other source of the language, those of part ``term`` the
    ``top_terms`` terms that the group uses most beyond their share of the language. Terms in fewer than
    ``least_documents`` documents of a language don't count. NULL counts as an empty text or name; a group without
    terms takes part with equal shares, and a language without terms has divergences of 0. Equal values are in the
    order of their items.
    """
    of_term = Window.partitionBy("lang", "term")
    counts = stored(term_counts(docs, text_col, lang_col, source_col)
                    .withColumns({"common": F.sum("docs").over(of_term), "total": F.sum("n").over(of_term),
                                  "first": (F.row_number().over(of_term.orderBy("source")) == 1).cast("long")})
                    .filter(F.col("term").isNull() | (F.col("common") >= least_documents)).drop("docs", "common"),
                    "common-terms")
    kept = counts.filter("term IS NOT NULL")
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.sum("first").alias("firsts"),
                                              F.count(F.lit(1)).alias("used"))
    in_lang = Window.partitionBy("lang")
    filled = {c: F.coalesce(c, F.lit(0)) for c in ("words", "firsts", "used")}
    groups = stored(
        counts.filter("term IS NULL").select("lang", "source").join(sums, ["lang", "source"], "left").withColumns(filled)
        .withColumns({"terms": F.sum("firsts").over(in_lang), "lang_words": F.sum("words").over(in_lang),
                      "blocks": F.ceil(F.sum("used").over(in_lang) / BLOCK_POSTINGS),
                      "place": (F.row_number().over(in_lang.orderBy("source")) - 1).cast("long")})
        .withColumn("p0", F.when(F.col("terms") > 0, share("0", "words", "greatest(terms, 1)")).otherwise(1)), "term-groups")
    number = groups.count()

    known = broadcast_if_small(groups.select("lang", "source", "words", "terms", "lang_words", "blocks", "place"), number)
    postings = kept.join(known, ["lang", "source"]).withColumns(
        {"p": share("n", "words", "terms"), "q": share("total", "lang_words", "terms")})
    value = F.col("value").desc()
    of_group = Window.partitionBy("lang", "source").orderBy(value, "item")
    top = (postings.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           divergence("p", "q").alias("value"))
           .withColumn("rank", F.row_number().over(of_group)).filter(F.col("rank") <= top_terms))

    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "source", "p0"))).alias("peers"))
    langs = stored(langs, "language-sources")
    pairs = (groups.join(broadcast_if_small(langs, number), "lang")
             .select("lang", "source", "place", "terms", "p0", F.explode("peers").alias("other"))
             .select("lang", "source", "place", "terms", F.col("other.place").alias("peer"), F.col("other.source").alias("item"),
                     divergence("p0", "other.p0").alias("unused")).filter("place != peer"))
    pairs = (pairs.join(_pair_sums(postings, langs, number), ["lang", "place", "peer"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     (F.col("terms") * F.col("unused") + F.coalesce("added", F.lit(0))).alias("value"))
             .withColumn("rank", F.row_number().over(of_group)))
    return pairs.unionByName(top)


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ from each other and from their language."""
    return source_divergence(table(spark, data_dir, "documents"))
