"""Queries that run each operator, with its standard settings, on a full table in a directory of Parquet tables."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gastally.llm.decontamination import find_contamination
from gastally.llm.language_id import train_language_identifier
from gastally.llm.language_model import score_corpus
from gastally.llm.mixing import MixPlan, mix_sources, collect_source_names
from gastally.llm.quality import QualityModel, parse_host_and_path, train_quality_model
from gastally.llm.secret_scan import BASE_RULES, find_secrets
from gastally.llm.sharding import assign_shards, text_digest, text_size
from gastally.llm.simhash import find_near_duplicates
from gastally.llm.token_alignment import align_documents
from gastally.llm.topk import is_finite_vector, top_k_inner_products
from gastally.llm.toxicity import train_toxicity_model
from gastally.llm.warc import read_warc, write_warc
from gastally.llm.word_alignment import TokenizerPair
from gastally.storage import ScratchSpace

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
WINDOW_WORDS = 10
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_QUALITY_COLUMNS = (
    "score",
    "predicted",
    "text_score",
    "host",
    "path",
    "host_prior",
    "path_prior",
)
_HIDDEN_MARKUP_PATTERN = (
    r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
)
_BLOCK_TAG_PATTERN = r"(?i)</?(?:p|br|div|li|tr|h[1-6])\b[^<>]*>"
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, the one of ``num_folds`` excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == 0).alias("held_out")


def standard_mix(docs: DataFrame) -> MixPlan:
    """Mix sources with weights 5, 2, 1, 5, ... in name order, a budget of 150% of all words and at most two epochs."""
    return mix_sources(
        docs,
        dict(zip(collect_source_names(docs), cycle(SOURCE_WEIGHTS))),
        budget=1.5,
        max_epochs=2,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, quantised in steps of 1/256."""
    quantised = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * 256)
    )
    embeddings = read_table(spark, data_dir, "embeddings").where(
        is_finite_vector(F.col("embedding"))
    )
    vectors = embeddings.select("vec_id", quantised.alias("vector"))
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k_inner_products(queries, vectors, k=5, exclude_own=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus."""
    corpus = score_corpus(
        read_table(spark, data_dir, "documents"), training=~held_out(10)
    )
    train_tokens = F.lit(corpus.train_tokens).cast("bigint").alias("train_tokens")
    return corpus.scores.select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out(5))
    )
    return model.score(docs).select("doc_id", held_out(5), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    archive_dir = ScratchSpace(spark).child("archives").path
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_list = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, with identical texts in the same shard."""
    text = F.col("text")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        text_digest(text).alias("digest"),
    )
    doc_metadata = ScratchSpace(spark).stage(doc_metadata, "described")
    assignments = assign_shards(
        doc_metadata, NUM_SHARDS, F.col("digest"), F.col("size"), F.col("doc_id")
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def standard_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on 80% of the document labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(docs, labels.where(~held_out(5)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, parsing its ``source`` as a URL with a host and an optional directory."""
    docs = read_table(spark, data_dir, "documents")
    scored = standard_quality_model(spark, data_dir).score(
        docs, parse_host_and_path(F.col("source"))
    )
    return scored.select("doc_id", held_out(5), *_QUALITY_COLUMNS)


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its visible text, host and path."""
    visible_html = F.regexp_replace(
        F.regexp_replace("html", _HIDDEN_MARKUP_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
    )
    text = F.regexp_replace(visible_html, "<[^<>]*>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("doc_id"), "url", text.alias("text")
    )
    return (
        standard_quality_model(spark, data_dir)
        .score(pages)
        .selectExpr("doc_id AS page_id", *_QUALITY_COLUMNS)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and span count, using a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_language_identifier(docs.where(~held_out(5))).identify(docs)
    return predictions.select(
        "doc_id",
        held_out(5),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("spans").alias("n_spans"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""
    tokenizers = TokenizerPair.load(*TOKENIZER_FILES, tokenizer_dir)
    aligned = align_documents(read_table(spark, data_dir, "documents"), tokenizers)
    digest = F.when(F.col("n_groups") > 0, F.sha2("alignment", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("alignment")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts for the three base kinds, a digest of those spans, and all its spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.stop
                ),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )
