"""From raw documents to training tokens: language, near duplicates, benchmark passages, source mix, token files.

Each stage takes (spark, docs, tables_dir), where docs has the columns of the
`documents` table, and works on all that the stage before kept. Rows that
share a doc_id are kept, dropped and repeated together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.decontamination import benchmark_hits
from tracklens.llm.jaccard_join import near_duplicate_groups
from tracklens.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tracklens.llm.mixing import mix_sources
from tracklens.llm.queries import tokenizer_path
from tracklens.llm.token_files import read_token_checksums, write_token_files
from tracklens.session import work_dir
from tracklens.sources.scratch import Scratch

# A score that coin flips between families and within the family would reach.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit no language of the corpus better than another."""
    model = fit_language_model(docs.select("text", "lang"))
    texts = identify_languages(docs, model)
    return texts.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each near-duplicate group, keep the document with the smallest id."""
    groups = near_duplicate_groups(docs, Scratch(spark, "near-duplicates"))
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), Scratch(spark, "benchmark"))
    return docs.join(hits.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares of the words."""
    copies = mix_sources(docs, Scratch(spark, "mix")).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files; returned is their index, one row per document, with the folder they are in."""
    path = work_dir(spark, "outputs", f"training-tokens-{uuid.uuid4().hex}")
    write_token_files(docs, path, tokenizer_path(), Scratch(spark, "tokens"))
    return read_token_checksums(spark, path).withColumn("path", F.lit(path))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`; each stage's result is a written table."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, tables_dir), f"stage-{k}")
        if k:
            scratch.drop(f"stage-{k - 1}")
    return docs
