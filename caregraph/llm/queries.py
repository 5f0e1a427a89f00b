"""Corpus jobs. Each runs one operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding, label), ``pages`` (page_id, url, html) and ``benchmark`` (text). Token id lists are reported
as checksums of their little-endian 32-bit encoding, so results are cheap to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregraph.llm.byte_bpe import ByteBpe, read_ranks
from caregraph.llm.clustering import cluster_vectors
from caregraph.llm.embedding_dedup import EmbeddingDedup
from caregraph.llm.importance import fit_importance_model, resample
from caregraph.llm.language import fit_language_model
from caregraph.llm.packing import split_documents, pack_pieces
from caregraph.llm.quality import QualityFilter
from caregraph.llm.search import top_k_search
from caregraph.llm.simhash import find_near_duplicate_groups
from caregraph.llm.token_counts import count_tokens
from caregraph.llm.token_files import write_token_files
from caregraph.llm.tokenizing import pack_token_ids, tokenizer_path
from caregraph.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from caregraph.llm.urls import ALLOW, BLOCK, UrlRules, apply_url_rules
from caregraph.llm.vectors import quantize
from caregraph.operators.reshape import with_column_no_inline
from caregraph.workspace import new_scratch_path

SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 512
VECTOR_SCALE = 1024
N_NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100
DUPLICATE_COSINE = 0.93

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run :func:`pack_documents` on the ``documents`` table."""
    return pack_documents(read_table(spark, corpus_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return the placement of each document piece in sequences of 4,096 word-level tokens. The EOS token id is 1."""
    pieces = split_documents(
        docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=1
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def bpe_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level BPE, and return checksums of both outputs."""
    bpe = ByteBpe(read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken")))
    encoded = with_column_no_inline(
        read_table(spark, corpus_dir, "documents"), "ids", bpe.encode("text")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by quantized inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        N_NEIGHBOURS,
    )


def stored_token_ids(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write byte-level token files (EOS id 0), then read back each document's offset, token count and checksum."""
    docs = read_table(spark, corpus_dir, "documents")
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    stored = write_token_files(
        docs, token_dir, tokenizer_path("byte_bpe_50k.json"), end_id=0
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32(pack_token_ids("ids")).alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte count and byte-level token count, and flag documents over 512 tokens."""
    counts = count_tokens(
        read_table(spark, corpus_dir, "documents"), tokenizer_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def fit_corpus_quality_filter(spark: SparkSession, corpus_dir: str) -> QualityFilter:
    """Fit a quality filter with the default base thresholds on the corpus's quality labels."""
    labels = read_table(spark, corpus_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityFilter().fit(read_table(spark, corpus_dir, "documents"), labels)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's base statistics, whether it passes the filter, and the first matching rejection rule."""
    results = fit_corpus_quality_filter(spark, corpus_dir).judge(
        read_table(spark, corpus_dir, "documents")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_in_fold(2, n_folds=4)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("guess.language").alias("lang_pred"), "guess.score"
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, based on its own URL or an alias."""
    return apply_url_rules(
        read_table(spark, corpus_dir, "pages"), UrlRules.of(spark, URL_RULES)
    )


def fit_corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus's toxicity labels, excluding the one-third holdout set."""
    labels = read_table(spark, corpus_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    return fit_toxicity_model(
        read_table(spark, corpus_dir, "documents"),
        labels.filter(~_is_toxicity_holdout()),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the documents are ``held_out`` from training for evaluation."""
    scores = fit_corpus_toxicity_model(spark, corpus_dir).score(
        read_table(spark, corpus_dir, "documents")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding, quantized to 1/256, to one of 40 clusters using five k-means iterations."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return cluster_vectors(vectors, dimensions=64, k=40, n_rounds=5, seed=2).described()


def benchmark_like_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark, and sample 10% of those with 20+ words."""
    docs = read_table(spark, corpus_dir, "documents")
    model = fit_importance_model(
        docs, target=read_table(spark, corpus_dir, "benchmark")
    )
    return resample(model.weigh(docs), percent=10, min_words=20, seed=2024).drop(
        "n_words"
    )


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's links to near-duplicates with the same label, and whether it represents its group."""
    return EmbeddingDedup(DUPLICATE_COSINE).groups(
        read_table(spark, corpus_dir, "embeddings")
    )


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(1, n_folds=3)


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
