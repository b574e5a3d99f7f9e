"""From raw documents to sampled token sequences, one stage after another.

Each stage takes the documents that the stage before it kept, and returns them
with the same columns; the last returns token sequences. Between stages the
documents are written to the shared folder and read again, so a lost executor
repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language_id, near_duplicates, personal_data, piece_sampling
from tillroll.llm.queries import piece_model
from tillroll.llm.text_arrays import prefer_short_batches
from tillroll.llm.word_index import small
from tillroll.workspace import run_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``; documents without an id stay."""
    return docs.join(small(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that have no letters or read like none of the languages the corpus names."""
    prefer_short_batches(spark)
    model = language_id.fit(docs, run_dir(spark, "language-models"))
    return language_id.identify(docs, model, out=("__language", "__confidence", "__accepted")).where("__accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates (five-word shingles, similarity of 0.8 or more)."""
    prefer_short_batches(spark)
    groups = near_duplicates.groups(docs, shingle_words=5, percent=80)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count()
    kept = _without(docs, groups.where("not kept"))
    if not repeated:
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionAll(kept.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth of the words or more."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.contamination(docs, items).where("contaminated"))


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts the characters anew."""
    prefer_short_batches(spark)
    masked = docs.withColumn("text", personal_data.without_personal_data("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every remaining document."""
    prefer_short_batches(spark)
    return piece_sampling.encode(docs, piece_model(), samples=2)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data masking", masked_personal_data),
    ("piece sampling", token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
