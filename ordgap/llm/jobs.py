"""Corpus jobs over a folder of tables: (spark, root) -> DataFrame, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgap.llm.hamming import nearest_codes, sign_code
from ordgap.llm.hard_negatives import mine_hard_negatives
from ordgap.llm.jaccard import near_duplicate_groups
from ordgap.llm.kmeans_tree import nearest_vectors
from ordgap.llm.language import fit_language_model, identify_languages
from ordgap.llm.mixing import mix_sources
from ordgap.llm.packing import pack, token_pieces
from ordgap.llm.secret_scan import Rule, find_secrets
from ordgap.llm.subword_lattice import text_likelihoods
from ordgap.llm.token_files import read_token_files, with_starts, write_token_files
from ordgap.llm.tokens import tokenizer_file
from ordgap.llm.unigram_counts import count_tokens, unigram_pieces
from ordgap.llm.warc import read_warc, write_warc
from ordgap.llm.whitening import whiten
from ordgap.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (3, 1, 2)
SECRET_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_chars=12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
]


def held_out(id_col: str) -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def token_id_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' token-id files, read them back and digest each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file(WORD_TOKENIZER), end_id=1)
    digests = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(digests).select("doc_id", "start", "n_tokens", "ids_crc32")


def pack_documents(docs: DataFrame, spec: bytes, capacity: int) -> DataFrame:
    """Places of all token pieces of the documents, with a digest of each piece's ids."""
    pieces = token_pieces(docs, spec, capacity, end_id=0)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity, order_by=["doc_id", "piece"])


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER), SEQUENCE_LENGTH)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from each document when the sources are mixed to one and a half times the corpus."""
    return mix_sources(table(spark, root, "documents"), SOURCE_WEIGHTS, total_share=1.5, max_epochs=2)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts per kind, the spans and their digest."""
    found = find_secrets(table(spark, root, "documents"), SECRET_RULES)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}")
              for r in SECRET_RULES]
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of unigram tokens of every document, to size training runs."""
    return count_tokens(table(spark, root, "documents"), tokenizer_file(PIECE_MODEL))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages as WARC files, read them back and list each page's payload and record."""
    path = scratch_path(spark, "warc")
    write_warc(table(spark, root, "pages"), path)
    return read_warc(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_binary_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding, by exact search."""
    codes = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 20 == 0), k=10).withColumnRenamed("id", "vec_id")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """About the ten nearest embeddings of every hundredth one, by Euclidean distance."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 100 == 0, k=10).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, with a calibrated score, learned outside the held-out fifth."""
    docs = table(spark, root, "documents")
    model = fit_language_model(docs.where(~held_out("doc_id")))
    return identify_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that link by at least three quarters of their five-word shingles."""
    return near_duplicate_groups(table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model learned outside a held-out seventh."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = text_likelihoods(table(spark, root, "documents"), ~held, unigram_pieces(tokenizer_file(PIECE_MODEL)))
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def on_grid(vector: str, scale: int, shift: int = 0) -> Column:
    """Components times `scale`, rounded down, plus `shift`; null if one is null, not finite or beyond 2^52."""
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < 2.0 ** 52, F.lit(False)))  # NaN is greater than any number
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + shift))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings' 16 leading whitened components; one row per embedding and component."""
    x = on_grid("embedding", scale=64, shift=1_000_000)
    found = whiten(table(spark, root, "embeddings").select("vec_id", x.alias("x")), components=16)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the rows carry the next label, as noise to mine."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), noisy.alias("label"), on_grid("embedding", 256).alias("x"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)
