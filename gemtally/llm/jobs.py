"""Jobs that run each corpus operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemtally.concurrency import run_concurrently
from gemtally.functions.sql import aliased_exprs
from gemtally.llm import (
    conversations,
    decontamination,
    extraction,
    jaccard,
    merkle,
    packing,
    ppm,
    quality,
    secret_scan,
    sharding,
    top_k,
    toxicity,
    unigram,
    url_filter,
)
from gemtally.llm.frames import limit_arrow_batch_size
from gemtally.llm.starter_findings import generate_starter_findings

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
HOLDOUT_CONDITION = "coalesce(crc32(binary(string(doc_id))) % 5 = 1, false)"
URL_RULES = (
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, limiting the session's Arrow batch size to handle long texts."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Train a forest classifier on the starter findings and the candidates in ``docs`` that strict rules can label."""
    starter_findings = generate_starter_findings(docs.sparkSession)
    rule_labelled = secret_scan.label_by_rules(secret_scan.find_candidates(docs))
    return secret_scan.train_secret_model(
        rule_labelled.select(*starter_findings.columns).union(starter_findings)
    )


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the labelled documents: three themes found in the toxic ones, then ``toxic``."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return toxicity.train_chain(docs, labels, ["toxic"], themes=3)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences as chunks of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential in the documents, with the classifier's prediction."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(docs, secret_model(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality by co-training on content and metadata views."""
    views = quality.build_page_views(read_table(spark, data_dir, "documents"))
    return quality.score_quality(
        views, quality.co_train(views, read_table(spark, data_dir, "labels"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product (fixed-point scale 64) of each vector with an id divisible by 20."""
    vectors = top_k.to_fixed_point(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k.top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category, and whether it is classified as toxic."""
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_chain(spark, data_dir)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 256
) -> DataFrame:
    """Return each document with its assigned shard."""
    lookup_table = sharding.build_lookup_table(
        sharding.make_equal_weight_shards(num_shards)
    )
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), lookup_table
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    summary_exprs = aliased_exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", *summary_exprs
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a word-unigram baseline, with a 20% training holdout."""
    docs = read_table(spark, data_dir, "documents")
    train_docs = docs.filter(f"NOT {HOLDOUT_CONDITION}")
    # Join the two scores on id and text hash, so rows with null ids and duplicate rows also yield one row each.
    keyed_docs = docs.selectExpr(
        "struct(doc_id, xxhash64(text) AS text_hash) AS doc_id", "text"
    )

    def compute_unigram_scores() -> DataFrame:
        model = unigram.train_unigram(train_docs)
        columns = aliased_exprs(train_tokens=f"{model.tokens}L", base_score="score")
        return unigram.score_unigram(keyed_docs, model).select(
            "doc_id", "n_tokens", "n_known", *columns
        )

    def compute_ppm_scores() -> DataFrame:
        return (
            ppm.score_ppm(keyed_docs, ppm.train_ppm(train_docs))
            .drop("n_symbols")
            .dropDuplicates(["doc_id"])
        )

    unigram_scores, ppm_scores = run_concurrently(
        spark, lambda score_fn: score_fn(), [compute_unigram_scores, compute_ppm_scores]
    )
    joined = unigram_scores.join(ppm_scores, "doc_id").withColumn(
        "doc_id", F.col("doc_id.doc_id")
    )
    return joined.select(
        "doc_id", *aliased_exprs(held_out=HOLDOUT_CONDITION), *joined.columns[1:]
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.9 over three-word shingles."""
    return jaccard.find_similar_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Pages whose id is labelled low quality lower their host's reputation."""
    pages = read_table(spark, data_dir, "pages")
    page_labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "quality = 0 AS is_bad"
    )
    return url_filter.classify_urls(
        pages, url_filter.compute_host_reputation(pages, page_labels), URL_RULES
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant roles alternate."""
    turns = read_table(spark, data_dir, "conversations")
    return conversations.get_repaired_turns(conversations.repair_conversations(turns))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and inclusion proof, with the Merkle root of the corpus."""
    manifest = merkle.build_manifest(read_table(spark, data_dir, "documents"))
    return merkle.build_inclusion_proofs(manifest, manifest.leaves).select(
        "row.doc_id", "leaf", "subroot", "root", "proof"
    )


def main_texts(spark: SparkSession, data_dir: str, own_pages: int = 300) -> DataFrame:
    """Extract each page's main text, training on the seed pages and on sampled input pages labelled by their markup."""
    pages = read_table(spark, data_dir, "pages")
    markup_labels = extraction.label_by_markup(
        extraction.sample_pages(pages.select("html"), own_pages)
    )
    model = extraction.train_extractor(
        extraction.generate_seed_labels(spark).union(markup_labels)
    )
    return extraction.extract_main_text(pages, model)
