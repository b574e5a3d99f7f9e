"""Corpus jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import collocations, decontamination, kneser_ney, language_id, license_scan, near_duplicates, nearest_vectors, page_text, personal_data, piece_sampling, quality_classifier, source_divergence, toxicity
from tillroll.llm.labelled import labelled_sample
from tillroll.llm.text_arrays import prefer_short_batches
from tillroll.workspace import run_dir

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    prefer_short_batches(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(key: str, folds: int, held: int) -> Column:
    """Whether a row belongs to the held-out fold of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == held, F.lit(False))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of all but the held-out seventh, beside an add-one unigram."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", _fold("doc_id", 7, 2).alias("held_out"))
    model = kneser_ney.fit(docs.where(~F.col("held_out")), run_dir(spark, "bigram-model"))
    scores = kneser_ney.score(docs, model, keep=("doc_id", "held_out"))
    return scores.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the stated languages of all but the held-out fifth."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _fold("doc_id", 5, 0))
    model = language_id.fit(docs.where(~F.col("held_out")), run_dir(spark, "language-models"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def _labelled(spark: SparkSession, sf_dir: str, label: str, rows: int) -> tuple[DataFrame, DataFrame]:
    """All documents with their fold, and a sample of labelled ones outside the held-out third."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", _fold("doc_id", 3, 1).alias("held_out"))
    return docs, labelled_sample(docs.where(~F.col("held_out")), _table(spark, sf_dir, "labels").where(~_fold("doc_id", 3, 1)), label, rows)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; the lexicon is learned from up to 10,000 labelled ones outside the held-out third."""
    docs, sample = _labelled(spark, sf_dir, "toxic", 10_000)
    scores = toxicity.score(docs, toxicity.learn(sample))
    return scores.withColumn("predicted", (F.col("score") >= toxicity.CUT).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; the classifier is fitted on up to 8,000 labelled ones outside the held-out third."""
    docs, sample = _labelled(spark, sf_dir, "quality", 8_000)
    scores = quality_classifier.score(docs, quality_classifier.fit(sample))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, a digest of their spans, and all spans as text."""
    docs = personal_data.personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind.isin(*personal_data.BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *map(count, personal_data.BASE), F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: word pairs as shingles, Jaccard similarity of 0.8 or more."""
    return near_duplicates.groups(_table(spark, sf_dir, "documents"), shingle_words=2, percent=80)


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, with their inclusion scores."""
    return piece_sampling.encode(_table(spark, sf_dir, "documents"), piece_model(), samples=2)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages of 13 words or more in every document; contaminated from a twentieth of its words."""
    found = decontamination.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join("near_items", ",").alias("near_items"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = license_scan.scan(_table(spark, sf_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    return nearest_vectors.nearest(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest word pairs and triples of every language among those that occur ten times or more."""
    return collocations.collocations(_table(spark, sf_dir, "documents"), run_dir(spark, "collocations"))


def source_divergence_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of every language stand apart, and the 50 terms that mark each source most."""
    return source_divergence.divergence(_table(spark, sf_dir, "documents"))


def main_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(_table(spark, sf_dir, "pages"))
