"""Personal data in documents, and the terms that give it away.

Addresses and numbers are found by their form. Each is a protected entity, and all words of
its documents are candidate terms. How much a term t reveals about an entity e is their
pointwise mutual information over all N documents, as a share of the information in e:

    log(p(e | t) / p(e)) / log(1 / p(e))        p(e) = n(e) / N

It is 1 if the term occurs only with the entity, and 0 if the two are independent. Most
entities occur once or twice, so p(e | t) is smoothed: PRIOR more documents with the term are
assumed, in which it meets the entity by chance only. One shared document proves nothing, since
an entity that occurs once meets every rare word of its document. A term therefore counts only if
it shares two different texts with the entity, and if at least half of the term's documents have
the entity; both hold alike for every size of corpus. Terms from GENERALISE on are replaced
by a general word wherever they occur, and those from REMOVE on are taken out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens.llm.words import BareWordHashes, words_of
from talentlens.session import scratch_path

KINDS = ("email", "ip", "card", "phone", "term")
GENERALISE, REMOVE = 0.8, 0.95
#: Documents in which each term is assumed to occur independently, besides those counted.
PRIOR = 1
#: Revealing terms that are looked up in one pass over the texts (16 bytes each).
PASS_TERMS = 4_000_000
#: Terms counted in a task before their counts are passed on.
COUNTED_TERMS = 2_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Starts at each @ and looks both ways, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", at + 1)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Fours of dotted numbers up to 255, counted from the start of each dotted chain."""
    for chain in _NUMBERS.finditer(text):
        parts, start = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i:i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts[i:i + 4]):
                yield start, end
            start = end + 1


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() < 40 else ()
        if 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0:
            yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind as a position in KINDS, end) of all personal data found by form, sorted."""
    return sorted((a, kind, b) for kind, find in enumerate((emails, addresses, cards, phones)) for a, b in find(text))


def _terms(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(number of the word, start, end) of words outside `spans`, without punctuation at their ends."""
    covered = bytearray(len(text))
    for a, _, b in spans:
        covered[a:b] = b"\1" * (b - a)
    for n, m in enumerate(_WORD.finditer(text)):
        word = m[0]
        a, b = m.end() - len(word.lstrip(_EDGE)), m.start() + len(word.rstrip(_EDGE))
        if b - a > 2 and covered.find(1, a, b) < 0:
            yield n, a, b


def _hashes(hashes: BareWordHashes, text: str) -> np.ndarray:
    """The term of each word of `text`, as a signed number."""
    return (hashes.of(words_of(text)) ^ np.uint64(2**63)).view(np.int64)


_FOUND = "doc_id long, text_hash long, base array<struct<kind: int, start: int, end: int>>, entities array<long>, terms array<long>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Personal data of each document, and the distinct terms of documents that have any."""
    base_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")]))
    hashes = BareWordHashes()
    for batch in batches:
        base, entities, terms, texts = [], [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = base_spans(text)
            texts.append(xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - 2**63 if spans else 0)
            base.append([{"kind": k, "start": a, "end": b} for a, k, b in spans])
            entities.append(list({xxhash.xxh3_64_intdigest(f"{k} {text[a:b]}".encode("utf-8", "surrogatepass")) - 2**63 for a, k, b in spans}))
            terms.append(np.unique(_hashes(hashes, text)[[n for n, _, _ in _terms(text, spans)]]) if spans else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.int64()), pa.array(base, base_type), pa.array(entities, pa.list_(pa.int64())), pa.array(terms, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "base", "entities", "terms"])


def term_documents(docs: DataFrame) -> DataFrame:
    """term and n_term, the number of documents that have it, over whole texts."""
    return docs.select("text").mapInArrow(_count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, seen, size = BareWordHashes(), [np.empty(0, np.int64)], 0

    def counts() -> pa.RecordBatch:
        terms, n = np.unique(np.concatenate(seen), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], names=["term", "n"])

    for batch in batches:
        for text in batch.column("text"):
            seen.append(np.unique(_hashes(hashes, text.as_py())))
            size += len(seen[-1])
            if size > COUNTED_TERMS:
                yield counts()
                seen, size = [np.empty(0, np.int64)], 0
    yield counts()


def revealing_terms(found: DataFrame, counts: DataFrame, threshold: float) -> DataFrame:
    """term and disclosure of each term that reveals at least `threshold` of some entity."""
    total = found.count()
    different_texts = F.min("text_hash") != F.max("text_hash")
    entities = found.select("doc_id", "text_hash", F.explode("entities").alias("entity"))
    # entities of the same documents have the same terms: they count as one
    groups = (entities.groupBy("entity")
              .agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64("doc_id")).alias("group"), different_texts.alias("repeated"))
              .where("repeated").drop("repeated"))
    places = entities.join(groups, "entity").select("doc_id", "group", "n_entity").distinct()
    pairs = (places.join(found.select("doc_id", "text_hash", "terms"), "doc_id")
             .select("group", "n_entity", "text_hash", F.explode("terms").alias("term"))
             .groupBy("group", "n_entity", "term").agg(F.count("*").alias("n_both"), different_texts.alias("repeated"))
             .where("repeated").select("term", "n_entity", "n_both").distinct())
    share = F.col("n_entity") / total
    given_term = (F.col("n_both") + PRIOR * share) / (F.col("n_term") + PRIOR)
    return (pairs.where(F.col("n_entity") < total).join(counts, "term").where(2 * F.col("n_both") >= F.col("n_term"))
            .groupBy("term").agg(F.max(1 - F.log(given_term) / F.log(share)).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def _marker(terms: np.ndarray, disclosure: np.ndarray):
    """Marks all occurrences of `terms`, which are sorted."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = BareWordHashes()
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("disclosure", pa.float64())]))
        for batch in batches:
            ids, marks = [], []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = value.as_py() or ""
                own = _hashes(hashes, text)
                at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
                hit = terms[at] == own
                if hit.any():
                    ids.append(doc_id)
                    marks.append([{"start": a, "kind": KINDS.index("term"), "end": b, "disclosure": float(disclosure[at[n]])}
                                  for n, a, b in _terms(text, base_spans(text)) if hit[n]])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(marks, kind)], names=["doc_id", "terms"])

    return mark


_MARKS = "array<struct<start: int, kind: int, end: int, disclosure: double>>"


def marked_terms(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """doc_id and terms, the places of all revealing terms in each document that has any."""
    passes = revealing.count() // PASS_TERMS + 1
    marked = docs.sparkSession.createDataFrame([], f"doc_id long, terms {_MARKS}")
    for p in range(passes):
        own = revealing.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == p).toPandas().sort_values("term")
        if len(own):
            mark = _marker(own["term"].to_numpy(np.int64), own["disclosure"].to_numpy(float))
            marked = marked.unionByName(docs.select("doc_id", "text").mapInArrow(mark, f"doc_id long, terms {_MARKS}"))
    return marked.groupBy("doc_id").agg(F.flatten(F.collect_list("terms")).alias("terms"))


def find_personal_data(docs: DataFrame, threshold: float = GENERALISE) -> DataFrame:
    """doc_id and spans (kind, start, end, disclosure) of personal data in each document.

    Spans count characters, end exclusive, and are sorted by start, then by kind in the order
    of KINDS. Kind "term" marks words, in any document, that reveal at least `threshold` of an entity;
    for the other kinds disclosure is 1. Null and empty texts have no spans. docs: doc_id and
    text; others are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "personal-data")
    docs.select("doc_id", "text").mapInArrow(_find, _FOUND).write.parquet(path)
    found = spark.read.parquet(path)
    path = scratch_path(spark, "revealing")
    revealing_terms(found, term_documents(docs), threshold).write.parquet(path)
    terms = marked_terms(docs, spark.read.parquet(path))
    base = F.transform("base", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), F.lit(1.0).alias("disclosure")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat(base, F.coalesce("terms", F.array().cast(_MARKS)))),
                        lambda s: F.struct(names[s.kind].alias("kind"), s.start.alias("start"), s.end.alias("end"), s.disclosure.alias("disclosure")))
    return found.select("doc_id", "base").join(terms, "doc_id", "left").select("doc_id", spans.alias("spans"))


def sanitised(text: str, spans: list) -> str:
    """`text` with its spans replaced: data by its kind, revealing terms by a general word or by nothing."""
    out, at = [], 0
    for s in spans:
        if s["start"] < at:  # inside a span that is gone already
            at = max(at, s["end"])
            continue
        out.append(text[at:s["start"]])
        if s["kind"] != "term":
            out.append(f"[{s['kind']}]")
        elif s["disclosure"] < REMOVE:
            word = text[s["start"]:s["end"]]
            out.append("[number]" if any(c.isdigit() for c in word) else "[name]" if word[0].isupper() else "[word]")
        at = s["end"]
    return "".join(out) + text[at:]


def sanitise(docs: DataFrame, threshold: float = GENERALISE) -> DataFrame:
    """`docs` with personal data and revealing terms replaced in `text`; null texts stay null."""
    replace = F.udf(lambda text, spans: None if text is None else sanitised(text, spans or []), "string", useArrow=True)
    found = find_personal_data(docs, threshold).where(F.size("spans") > 0).withColumnRenamed("spans", "_spans")
    return docs.join(found, "doc_id", "left").withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(replace("text", "_spans"))).drop("_spans")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:-1]]
    base = joined(F.filter("spans", lambda s: s.kind != "term"))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
