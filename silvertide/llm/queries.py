"""Named jobs over a folder of corpus tables, each a function of (spark, folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from silvertide.llm import bpe
from silvertide.llm.centroids import cluster
from silvertide.llm.credentials import scan_secrets
from silvertide.llm.decontamination import mark_contamination
from silvertide.llm.licenses import scan_licenses
from silvertide.llm.prefixes import id_digests, prefix_tree
from silvertide.llm.quality import judge, measure
from silvertide.llm.repeats import remove_repeats
from silvertide.llm.sharding import shuffle_into_shards
from silvertide.llm.simhash import near_duplicates
from silvertide.llm.state import checkpointed
from silvertide.llm.toxicity import expected_severity, train


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(data: Column) -> Column:
    return F.sha2(data.cast("binary"), 256)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    marked = mark_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    found = F.col("contamination")
    return marked.select(
        "doc_id", found.n_words.alias("n_words"), found.n_hit.alias("n_hit"), F.size(found["items"]).cast("bigint").alias("n_items"),
        _sha256(F.array_join(found["items"], ",")).alias("items_sha256"), (found.n_hit > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of what they decode to."""
    definition = bpe.word_bpe(tokenizers)
    return _table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), definition).alias("coded")).select("doc_id", "coded.*")


def license_finds(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of each document, with their places and labels."""
    scanned = scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("licenses.spans")
    phrases = F.filter(spans, lambda s: s.phrase)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return scanned.select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"), F.array_max(phrases["first"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["score"]), F.lit(0.0)).alias("score"), spans.alias("spans"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that stand earlier in the corpus, and a digest of the rest."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    found = F.col("repeats")
    return cut.select("doc_id", found.n_bytes.alias("n_bytes"),
                      found.n_removed.alias("n_removed"), found.n_spans.alias("n_spans"), _sha256(F.coalesce(found.kept, F.lit(""))).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it is in."""
    groups = near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document under a uniform shuffle into 16 shards."""
    text = F.coalesce("text", F.lit(""))
    slim = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(slim, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether it passes the rules for its host."""
    measured = measure(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    judged = judge(checkpointed(measured.select("doc_id", "source", "measures")))
    counts = [F.col(f"measures.{n}").alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "host_rate")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity grade (0 to 3) of each document; toxic from one half on."""
    documents = _table(spark, folder, "documents")
    model = train(documents, _table(spark, folder, "labels"))
    scored = documents.select("doc_id", expected_severity(F.col("text"), model).alias("severity"))
    return scored.select("doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic"))


def secret_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in each document: counts and a digest of those known by
    their form, and all spans as kind:start:end."""
    scanned = scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")
    places = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return scanned.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                          _sha256(places(F.filter(spans, lambda s: s.kind != "literal"))).alias("base_sha256"), places(spans).alias("spans"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding among eight, its squared distance, and how tight the clusters are."""
    found = cluster(_table(spark, folder, "embeddings"))
    facts = [(k, inertia, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
             for k, (centroid, inertia) in enumerate(zip(found.centroids, found.inertia))]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, centroid_sha256 string")
    return found.assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(found.inertia)).cast("bigint").alias("inertia"), "centroid_sha256")


def shared_prefixes(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """Nodes of the prefix tree of branched conversations, with a digest of those that end at each."""
    tree = prefix_tree(conversations, branches)
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return tree.nodes.join(id_digests(tree.ends), ["node_high", "node_low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
