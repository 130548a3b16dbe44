"""Text features, the five-tier classifier and learned word vectors, on MLlib.

The feature vector of a profile is a 128-value text embedding followed by five counts
(education, experience and language entries, followers, recommendations). The text
encoder is pluggable: the default is a JVM-side hashed bag of cleaned tokens, mean
pooled; `embed_with_encoder` runs any batch encoder in Arrow batches instead.
"""

from __future__ import annotations

import uuid
from typing import Callable

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import HashingTF, RegexTokenizer, StandardScaler, StopWordsRemover
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlens.functions import profile as P
from talentlens.operators.text_encoder import TextEncoder
from talentlens.operators.vectors import materialize
from talentlens.operators.word_vectors import word_vectors
from talentlens.plans.common import Tables
from talentlens.plans.scoring import Scoring, tiers_of
from talentlens.plans.titles import classify_titles_of
from talentlens.schema import FEATURE_DIM, TEXT_EMBED_DIM, VECTOR_DIM
from talentlens.session import scratch_path
from talentlens.sources import tables as io
from talentlens.streaming.tables import VersionedTable

SEED = 42
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def clean_tokens(df: DataFrame, text_col: str = "text", out_col: str = "tokens",
                 stop_words: list[str] | None = None) -> DataFrame:
    """Lower-cased runs of letters or digits, English stop words removed."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="__raw", pattern=TOKEN_PATTERN, gaps=False,
                         toLowercase=True, minTokenLength=1)
    words = stop_words if stop_words is not None else StopWordsRemover.loadDefaultStopWords("english")
    rem = StopWordsRemover(inputCol="__raw", outputCol=out_col, stopWords=words)
    return rem.transform(tok.transform(df)).drop("__raw")


def clean_bio_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each profile's descriptive text with common stop words removed."""
    return clean_tokens(Tables(spark, tables_dir).latest_of(P.profile_text().alias("text"))).select("id", "tokens")


def hashed_embedding(df: DataFrame, tokens_col: str = "tokens", dim: int = TEXT_EMBED_DIM,
                     out_col: str = "embedding") -> DataFrame:
    """Mean of one-hot hashed token vectors: a deterministic stand-in text encoder."""
    tf = HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=dim)
    n = F.greatest(F.array_size(tokens_col), F.lit(1)).cast("double")
    return tf.transform(df).withColumn(
        out_col, F.transform(vector_to_array("__tf"), lambda x: x / n)).drop("__tf")


def embed_with_encoder(df: DataFrame, text_col: str, encoder_factory: Callable[[], Callable],
                       dim: int = TEXT_EMBED_DIM, out_col: str = "embedding") -> DataFrame:
    """Run a batch text encoder inside the tasks, in Arrow batches.

    `encoder_factory()` is called once per task and returns a function from a list of
    texts to an (n, dim) array; model weights are loaded there, on the executor.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        encode = encoder_factory()
        for pdf in batches:
            vecs = np.asarray(encode(pdf[text_col].fillna("").tolist()), dtype=np.float64)
            pdf[out_col] = list(vecs.reshape(len(pdf), dim))
            yield pdf

    return df.mapInPandas(run, schema)


def embedded(rows: DataFrame, encoder_factory=None) -> DataFrame:
    """`rows` with `embedding`, the vector of their `text`, by a trained encoder, a factory of one, or hashing."""
    if isinstance(encoder_factory, TextEncoder):
        return encoder_factory.embed(clean_tokens(rows)).drop("tokens")
    if encoder_factory is not None:
        return embed_with_encoder(rows, "text", encoder_factory)
    return hashed_embedding(clean_tokens(rows)).drop("tokens")


def embed_profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """128-value embedding of each profile's descriptive text."""
    return embedded(Tables(spark, tables_dir).latest_of(P.profile_text().alias("text"))).select("id", "embedding")


def trained_encoder(t: Tables) -> TextEncoder:
    """An encoder learned from the descriptive texts of all profiles, and saved."""
    tokens = materialize(clean_tokens(t.latest_of(P.profile_text().alias("text"))).select("tokens"))
    encoder = TextEncoder.train(tokens, t.out("text_encoder"), TEXT_EMBED_DIM, seed=SEED)
    tokens.unpersist()
    return encoder


def train_text_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile's text, embedded by an encoder that is learned from these texts and saved."""
    t = Tables(spark, tables_dir)
    encoder = trained_encoder(t)
    return embedded(t.latest_of(P.profile_text().alias("text")), encoder).select("id", F.col("embedding").alias("vector"))


def feature_counts() -> Column:
    """The five counts of a profile row as one array of doubles."""
    return F.array(*[c.cast("double") for c in P.count_features()]).alias("counts")


def with_features(rows: DataFrame, encoder_factory=None) -> DataFrame:
    """`rows` with `features` in place of `text` and `counts`: embedding, then the unscaled counts."""
    return embedded(rows, encoder_factory).withColumn("features", F.concat("embedding", "counts")).drop(
        "text", "counts", "embedding")


def featured(s: Scoring, encoder_factory=None) -> DataFrame:
    """Every scored profile with its features, from one pass over the profiles."""
    return with_features(s.scored(P.profile_text().alias("text"), feature_counts()), encoder_factory)


def build_profile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table of every scored profile, written to the shared folder."""
    s = Scoring(spark, tables_dir)
    path = s.t.out("profile_features")
    io.write_table(featured(s).select("id", "features", "score"), path)
    return spark.read.parquet(path)


def split_of(df: DataFrame, weights=(0.7, 0.3), seed: int = SEED) -> DataFrame:
    """'train' or 'test' from a hash of (id, seed): independent of partitioning and order."""
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1_000_000)).cast("double") / 1_000_000.0
    cut = weights[0] / float(sum(weights))
    return df.withColumn("part", F.when(u < cut, F.lit("train")).otherwise(F.lit("test")))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 70/30 split of the profiles that have a tier."""
    labelled = tiers_of(Scoring(spark, tables_dir).scored()).where(F.col("tier").isNotNull())
    return split_of(labelled).select("id", "tier", "part")


def model_input(features, log_counts: bool = True):
    """Network input from a feature array: the embedding as is and, by default, log1p of
    the five heavy-tailed counts (the stored feature table keeps them unscaled)."""
    f = F.col(features) if isinstance(features, str) else features
    if not log_counts:
        return array_to_vector(f)
    return array_to_vector(F.transform(f, lambda x, i: F.when(i >= TEXT_EMBED_DIM, F.log1p(x)).otherwise(x)))


def training_rows(s: Scoring, log_counts: bool = True, encoder_factory=None) -> DataFrame:
    """(id, label, input vector, part) with NULL labels and wrong-length features dropped."""
    rows = split_of(tiers_of(featured(s, encoder_factory)))
    rows = rows.where(F.col("tier").isNotNull() & (F.array_size("features") == FEATURE_DIM))
    return rows.select("id", F.col("tier").cast("double").alias("label"),
                       model_input("features", log_counts).alias("fv"), "part")


def tier_pipeline(layers=(FEATURE_DIM, 64, 32, 5), max_iter: int = 100, block_size: int = 128,
                  seed: int = SEED, scale: bool = True) -> Pipeline:
    """Feed-forward network 133-64-32-5; optional standardization of its inputs."""
    stages = []
    inp = "fv"
    if scale:
        stages.append(StandardScaler(inputCol="fv", outputCol="fv_scaled", withMean=True, withStd=True))
        inp = "fv_scaled"
    stages.append(MultilayerPerceptronClassifier(
        featuresCol=inp, labelCol="label", layers=list(layers), maxIter=max_iter,
        blockSize=block_size, seed=seed))
    return Pipeline(stages=stages)


def metrics_of(preds: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """rows, accuracy and weighted F1 of (label, prediction) pairs, as exact aggregates."""
    pairs = preds.groupBy(F.col(label).cast("int").alias("l"), F.col(prediction).cast("int").alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    per_label = pairs.groupBy("l").agg(F.sum("n").alias("support"),
                                       F.sum(F.when(F.col("l") == F.col("p"), F.col("n"))).alias("tp"))
    per_pred = pairs.groupBy(F.col("p").alias("l")).agg(F.sum("n").alias("predicted"))
    j = per_label.join(per_pred, "l", "left").fillna(0, ["tp", "predicted"])
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    j = j.withColumn("f1", f1)
    return j.agg(F.sum("support").cast("bigint").alias("rows"),
                 (F.sum("tp") / F.sum("support")).alias("accuracy"),
                 (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


#: Each optimizer iteration is one job over all training rows; tasks of fewer rows would be mostly overhead.
ROWS_PER_TRAINING_PARTITION = 2_000


def model_path(t: Tables) -> str:
    return t.out("tier_model")


def finished_models(t: Tables) -> VersionedTable:
    """The folder of each completely saved model; one whose save was stopped is not listed."""
    return VersionedTable(t.spark, f"{model_path(t)}/finished")


def train_model(spark: SparkSession, tables_dir: str):
    """Fit, save, reload and check that predictions are identical.

    Returns (reloaded model, metrics frame).
    """
    s = Scoring(spark, tables_dir)
    path = scratch_path(spark, "training_rows")
    training_rows(s).write.parquet(path)
    rows = spark.read.parquet(path)
    # a task for each core, until rows are so many that tasks should grow with them
    n, cores = rows.count(), spark.sparkContext.defaultParallelism
    rows = rows.repartition(max(min(cores, n // ROWS_PER_TRAINING_PARTITION), n // 200_000) + 1).persist()
    train = rows.where(F.col("part") == "train")
    test = rows.where(F.col("part") == "test")
    model = tier_pipeline().fit(train)
    path = f"{model_path(s.t)}/{uuid.uuid4().hex}"
    model.save(path)
    finished_models(s.t).add(spark.createDataFrame([(path,)], "path string"))
    loaded = PipelineModel.load(path)
    a = model.transform(test).select("id", "prediction")
    b = loaded.transform(test).select("id", F.col("prediction").alias("p2"))
    if a.join(b, "id").where(F.col("prediction") != F.col("p2")).limit(1).count():
        raise RuntimeError("reloaded classifier predicts differently")
    metrics = metrics_of(loaded.transform(test))
    counts = rows.groupBy().agg(F.sum((F.col("part") == "train").cast("long")).alias("train_rows"),
                                F.sum((F.col("part") == "test").cast("long")).alias("test_rows"))
    report = materialize(_one_row(counts, metrics), small=True)
    rows.unpersist()
    return loaded, report


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two one-row frames side by side."""
    return a.withColumn("__k", F.lit(1)).join(b.withColumn("__k", F.lit(1)), "__k").drop("__k")


def train_tier_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the tier classifier; report train and test rows, accuracy and weighted F1."""
    _, out = train_model(spark, tables_dir)
    return out.select("train_rows", "test_rows", "accuracy", "weighted_f1")


def load_or_train(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The newest model that was saved completely; trains one if there is none."""
    saved = finished_models(Tables(spark, tables_dir)).current()
    return PipelineModel.load(saved.first().path) if saved is not None else train_model(spark, tables_dir)[0]


def with_tier(rows: DataFrame, model: PipelineModel, about: str, name: str) -> DataFrame:
    """`rows` (position, counts, ...) with `name`, the tier predicted with column `about` as the bio."""
    texts = rows.withColumn("text", P.profile_text(about))
    ready = embedded(texts).withColumn("fv", model_input(F.concat("embedding", "counts")))
    return model.transform(ready).select(*rows.columns, F.col("prediction").cast("int").alias(name))


def predictions_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = load_or_train(spark, tables_dir)
    test = training_rows(Scoring(spark, tables_dir)).where(F.col("part") == "test")
    return model.transform(test).select("id", F.col("label").cast("int").alias("label"),
                                        F.col("prediction").cast("int").alias("prediction"))


def predict_profile_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted tier of each held-out profile, from the saved classifier."""
    return predictions_of(spark, tables_dir)


def evaluate_tier_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of held-out predictions."""
    return metrics_of(predictions_of(spark, tables_dir))


def advise_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice table from predicted tiers of held-out profiles, written to the shared folder."""
    t = Tables(spark, tables_dir)
    preds = predictions_of(spark, tables_dir)
    df = preds.join(t.latest_of("name", "url", P.suggestions().alias("suggestions")), "id")
    rank = P.advice_rank("prediction", "suggestions")
    out = df.select("id", "name", "url", "prediction", rank.cast("int").alias("score_rank"),
                    P.rank_message(rank).alias("score_message"), "suggestions")
    path = t.out("advice_predicted")
    io.write_table(out, path)
    return spark.read.parquet(path)


def title_token_rows(titles: DataFrame) -> DataFrame:
    return titles.where(F.col("title").isNotNull()).select(P.title_tokens("title").alias("tokens"))


def fit_title_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word vectors learned from every normalized title, saved as a table."""
    t = Tables(spark, tables_dir)
    path = t.out("title_word_vectors")
    io.write_table(word_vectors(title_token_rows(t.titles), "tokens", VECTOR_DIM), path)
    return spark.read.parquet(path)


def fit_education_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word vectors learned from the education text of every profile."""
    t = Tables(spark, tables_dir)
    rows = t.latest_of(P.title_tokens(F.lower(P.education_text())).alias("tokens"))
    return word_vectors(rows, "tokens", VECTOR_DIM)


def classify_job_titles_trained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title map from vectors fitted on the titles themselves; written to the shared folder."""
    t = Tables(spark, tables_dir)
    vectors = fit_title_vectors(spark, tables_dir).select(F.col("word").alias("term"), "vector")
    path = t.out("title_map_trained")
    io.write_table(classify_titles_of(t.titles, t.categories, t.term_vectors, vectors=vectors), path)
    return spark.read.parquet(path)
