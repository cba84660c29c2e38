"""The operators applied to whole tables. Each function takes (spark, tables_dir) and returns one row per input row."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.collocations import collocations
from tracklens.llm.decontamination import benchmark_hits
from tracklens.llm.jaccard_join import near_duplicate_groups
from tracklens.llm.language import fit_language_model, identify_languages
from tracklens.llm.lexical_search import best_documents
from tracklens.llm.main_text import extract_main_text
from tracklens.llm.mixing import mix_sources
from tracklens.llm.nearest import nearest_neighbours
from tracklens.llm.repeated_passages import remove_repeated_passages
from tracklens.llm.secrets_scan import KINDS, find_secrets
from tracklens.llm.token_counts import line_token_counts as count_line_tokens
from tracklens.llm.token_files import read_token_checksums, write_token_files
from tracklens.llm.web_archive import read_archives, write_archives
from tracklens.session import work_dir
from tracklens.sources.scratch import Scratch

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, which no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_sources(_table(spark, tables_dir, "documents"), Scratch(spark, "mix"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that has not seen the held-out ones."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group, named by its smallest doc_id."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), Scratch(spark, "near-duplicates"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of each document's ids, as read back from the token files written for them."""
    path = work_dir(spark, "outputs", f"tokens-{uuid.uuid4().hex}")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_path(), Scratch(spark, "tokens"))
    return read_token_checksums(spark, path)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage, and the items they come from."""
    hits = benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), Scratch(spark, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"), Scratch(spark, "passages"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all pages, as read back from the archives written for them."""
    path = work_dir(spark, "outputs", f"archives-{uuid.uuid4().hex}")
    write_archives(_table(spark, tables_dir, "pages"), path, Scratch(spark, "archives"))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).where("record_id is not null").select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, Scratch(spark, "nearest"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each page, without what stands around it."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each line of each document."""
    return count_line_tokens(_table(spark, tables_dir, "documents"), tokenizer_path())


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), Scratch(spark, "search"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = find_secrets(_table(spark, tables_dir, "documents"), Scratch(spark, "secrets"))
    name = F.array(*(F.lit(k) for k in KINDS))
    places = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", name[s["kind"]], s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    by_form = F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(places(by_form).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"), of_kind("random"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's first 2000 phrases whose words belong together."""
    found = collocations(_table(spark, tables_dir, "documents"), Scratch(spark, "phrases"))
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", F.col("at.doc_id").alias("found_in"))
