"""Corpus jobs over the tables ``documents``, ``labels`` and ``pages``.

Each job applies one operator of this package to a whole table and returns a
row for each input row (packing: for each piece of a document).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratekit.llm import bpe, centroids, credentials, exact_dedup, language_id, near_dedup, packing, quality, ranked_search, shingle_join, toxicity, url_filter, warc
from cratekit.llm.rows import numbered
from cratekit.session import fresh_dir, stored
from cratekit.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"

#: Hosts and paths that are always allowed or blocked; the longest match counts.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> Column:
    """A fixed fold for each document, so that learning and testing stay apart."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    folder = fresh_dir(spark, "archives")
    warc.write_archives(_read(spark, tables_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the one that stays among equal texts, and how many there are."""
    prints = exact_dedup.fingerprints(_read(spark, tables_dir, "documents"))
    matched = exact_dedup.match_copies(prints, exact_dedup.in_earlier_half(F.col("doc_id")))
    return matched.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the held-out fold's labels."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = toxicity.learn_toxicity(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def token_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document, decode the ids again, and give digests of both."""
    vocabulary = bpe.read_vocabulary(VOCABULARY)
    docs = _read(spark, tables_dir, "documents")
    decoded = docs.select("doc_id", bpe.encode_and_decode(F.col("text"), vocabulary).alias("both"))
    return decoded.select("doc_id", "both.*").select(
        "doc_id",
        F.shiftright(F.octet_length("ids").cast("long"), 2).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over each document and whether it passes fixed and certified limits.

    Documents of fewer than 20 words, or with over 30% of their words in
    repeated passages, always fail.
    """
    judged = quality.apply_rules(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"
    )


def credentials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind and the places of all spans."""
    docs = _read(spark, tables_dir, "documents")
    found = credentials.find_credentials(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("strong", lambda span: span["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(credentials.written(F.col("strong")), 256).alias("base_sha256"),
        credentials.written(F.col("spans")).alias("spans"),
    )


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    packed = packing.pack_documents(_read(spark, tables_dir, "documents"), bpe.read_vocabulary(VOCABULARY))
    return packed.withColumn("length", F.col("length").cast("long"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    judged = url_filter.judge_urls(_read(spark, tables_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of each document, named by its largest doc_id."""
    rows = numbered(_read(spark, tables_dir, "documents"), at_rest=True)
    return near_dedup.label_documents(rows.select("row", "doc.doc_id", "doc.text")).drop("row")


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt without the held-out fold."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = language_id.learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= language_id.NARROW_MARGIN).alias("reliable"),
    )


def vector_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding, with its distance and its cluster's spread."""
    vectors = _read(spark, tables_dir, "embeddings")
    found = centroids.cluster_vectors(vectors, dims=64, k=40, rounds=5, seed="2")
    written = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", written).drop("centroid")


def linked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that shingle similarity joins, each under its smallest doc_id."""
    return shingle_join.link_documents(_read(spark, tables_dir, "documents"))


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = stored(ranked_search.index_documents(_read(spark, tables_dir, "documents")), "search_index")
    return ranked_search.search(index, _read(spark, tables_dir, "benchmark"), limit=50)
