"""Toxicity scores from the compressed lengths of text windows.

Two zstandard dictionaries are trained, one on ordinary texts and one on toxic texts. Each
window of a text is compressed once with the ordinary material alone and once with the toxic
dictionary added; the bytes that the second saves say how much the window resembles toxic
text. A logistic curve, fitted on labelled texts that no dictionary has seen, turns the
largest savings of a text into a score and so sets the thresholds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 12
RUN = 5


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each text; null and empty texts count as one blank window."""
        return _logistic(self.features(texts) @ self.weights)

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        plain, primed = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)
        rows, windows, starts = [], [], [0]

        def flush() -> None:
            saved = _lengths(plain, windows) - _lengths(primed, windows)
            for a, b in zip(starts, starts[1:]):
                own = saved[a:b]
                top = np.sort(own[np.argpartition(own, len(own) - 2)[-2:]]) if len(own) > 1 else np.array([0, own[0]])
                over = np.maximum(own - 2, 0).sum()
                rows.append((1.0, top[1], top[0], np.log1p(over), np.log2(len(own) + 1)))
            windows.clear()
            starts[1:] = []

        for text in texts:
            words = (text or "").lower().encode("utf-8", "surrogatepass").split()
            windows.extend([b" " + b" ".join(words[i:i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)] or [b" "])
            starts.append(len(windows))
            if len(windows) > 20_000:
                flush()
        if len(starts) > 1:
            flush()
        return np.array(rows, float).reshape(-1, 5)


def train(ordinary: list[str], toxic: list[str], toxic_share: float, toxic_bytes: int = 1024,
          ordinary_bytes: int = 32_768) -> ToxicityModel:
    """Trains dictionaries on one half of each list and calibrates scores on the other half.

    toxic_share: how much of all labelled text is toxic. Toxic texts are mostly ordinary
    words, so the toxic dictionary is trained on words that hold a run of RUN letters which
    the ordinary texts never have. With a class missing, every score is toxic_share.
    """
    if len(ordinary) < 2 or len(toxic) < 2:
        share = min(max(toxic_share, 1e-6), 1 - 1e-6)
        return ToxicityModel(b" ", b" ", np.array([np.log(share / (1 - share)), 0, 0, 0, 0]))
    fit_ordinary, fit_toxic = ordinary[::2], toxic[::2]
    known: set[str] = set()
    for text in ordinary:
        spaced = f" {' '.join(text.lower().split())} "
        known.update(spaced[i:i + RUN] for i in range(len(spaced) - RUN + 1))

    def unusual(word: str) -> bool:
        spaced = f" {word} "
        return any(spaced[i:i + RUN] not in known for i in range(len(spaced) - RUN + 1))

    plain = [" ".join(words[i:i + 60]) for t in fit_ordinary for words in [t.lower().split()] for i in range(0, len(words), 60)]
    marked = [" " + " ".join(w for w in t.lower().split() if unusual(w)) for t in fit_toxic]
    model = ToxicityModel(_dictionary(plain[:40_000], ordinary_bytes, 200), _dictionary(marked, toxic_bytes, 12), np.zeros(5))
    x = np.concatenate([model.features(ordinary[1::2]), model.features(toxic[1::2])])
    y = np.repeat([0.0, 1.0], [len(ordinary[1::2]), len(toxic[1::2])])
    weight = np.where(y == 1, toxic_share / y.sum(), (1 - toxic_share) / (1 - y).sum()) * len(y)
    model.weights = _fit_logistic(x, y, weight)
    return model


def _dictionary(texts: list[str], size: int, segment: int) -> bytes:
    samples = [x for t in texts if len(x := t.encode("utf-8", "surrogatepass")) > 8]
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take its end as it is
        return b"".join(samples)[-size:].rjust(8)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters.from_level(
        3, window_log=17, min_match=4, strategy=zstandard.STRATEGY_BTOPT, write_content_size=False,
        write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=how)


def _lengths(compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
    return np.array([len(x) for x in compressor.multi_compress_to_buffer(windows, threads=0)])


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the ridge keeps separable data finite."""
    w = np.zeros(x.shape[1])
    pull = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, x.T @ (weight * (y - p)) - pull @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def held_out(doc_id) -> F.Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """A model from the labels (doc_id, toxic) of documents that are not held out.

    At most `per_class` labelled documents of each class are read, chosen by a hash of
    their id; their texts go to the driver.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    texts: dict[int, list[str]] = {}
    for toxic in (0, 1):
        chosen = usable.where(F.col("toxic") == toxic).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
        texts[toxic] = [r.text for r in sorted(found.collect(), key=lambda r: zlib.crc32(str(r.doc_id).encode()))]
    return train(texts[0], texts[1], counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score for each row of `docs` (doc_id, text; others are ignored)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(t.as_py() for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
