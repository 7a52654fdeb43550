"""Jobs over the corpus tables of a folder: each applies one operator to its whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm import byte_pairs, decontamination, fluency, infilling, language_id, lm_scoring, manifest, mixing, quality_rules, secrets, simhash, surrogates, url_rules
from thinfile.session import job_output_dir
from thinfile.sources.tables import read_table


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics and quality verdict of every document."""
    return quality_rules.report(read_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in verbatim benchmark passages, and the items they come from."""
    found = decontamination.match_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    hits = decontamination.hit_words("hit_spans")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
        "longest_match",
    )


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document. The model learns from all but
    one document in seven, chosen by a checksum of the id."""
    docs = read_table(spark, folder, "documents")
    held_out = lambda: F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    scores = lm_scoring.score_texts(docs, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_duplicates(read_table(spark, folder, "documents")).drop("text_hash")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix takes from every document."""
    return mixing.mix(read_table(spark, folder, "documents"), keep=["doc_id"]).drop("copies")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, by kind and place."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(secrets.describe(known), 256).alias("base_sha256"), secrets.describe(F.col("secrets")).alias("spans"))


#: Sites that editors have decided on.
LISTED_SITES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address. Pages labelled toxic or of low quality teach the mined rules."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted"))
    return url_rules.judge(pages, pages.join(labels, "page_id"), LISTED_SITES)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page; documents with a language teach the text model."""
    return language_id.identify(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def judge_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document under a model of the texts that people rated good."""
    trusted = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return fluency.judge(read_table(spark, folder, "documents"), trusted)


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data.

    The key is the session setting ``thinfile.surrogates.key``. Where it is
    unset, each call draws its own, and surrogates of two calls do not match.
    """
    key = spark.conf.get("thinfile.surrogates.key", None) or uuid.uuid4().hex
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), key)


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    vocabulary = byte_pairs.read_ranks()
    encoded = byte_pairs.encode(read_table(spark, folder, "documents"), vocabulary, keep=["doc_id"])
    decoded = byte_pairs.decode(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests of the new and of the restored text."""
    packed = infilling.pack(read_table(spark, folder, "documents").select("doc_id", "text"))
    return infilling.with_digests(infilling.rearrange(packed)).withColumnRenamed("n_lines", "n")


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every second
    document, chosen by a checksum of its id, has lost its line ends."""
    docs = read_table(spark, folder, "documents")
    digest = lambda text: manifest.row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(changed, digest(F.replace("text", F.lit("\n"), F.lit("")))).alias("copy"))
    proofs = manifest.build(rows, job_output_dir(spark, "document_manifest"), digest="leaf")
    folded = manifest.fold(F.coalesce("copy", "leaf"), F.col("proof"))
    return proofs.select("doc_id", "leaf", F.col("group_root").alias("subroot"), "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
