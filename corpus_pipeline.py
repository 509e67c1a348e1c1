"""Corpus preparation in five stages, from raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which `run` writes to the shared
checkpoint folder and reads back for the next one. All stages but the last return the columns they
were given:

1. language: documents without a recognisable language go;
2. near duplicates: of each group only the document with the smallest id stays;
3. secrets: credentials are masked in the text;
4. mix: sources are brought to their target weights, documents stay whole and may repeat;
5. pack: token pieces are placed into sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgap.llm.jaccard import near_duplicate_rows
from ordgap.llm.jobs import (
    SECRET_RULES, SEQUENCE_LENGTH, SOURCE_WEIGHTS, WORD_TOKENIZER, held_out, pack_documents, table,
)
from ordgap.llm.language import UNKNOWN, fit_language_model, language_of
from ordgap.llm.mixing import mix_sources
from ordgap.llm.secret_scan import find_secrets, mask
from ordgap.llm.storage import small_side, written
from ordgap.llm.tokens import tokenizer_file

# Held-out texts in a learned language score 0.79 and more, and at least 0.97 of their n-grams are usual.
LEAST_LANGUAGE_SCORE = 0.65
LEAST_USUAL_SHARE = 0.85


def row_key() -> Column:
    """Ids may be null or stand at several texts, so rows are matched by id and text."""
    return F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_hash"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text or letters, and those in none of the learned languages."""
    model = fit_language_model(docs.where(~held_out("doc_id")))
    found = docs.select(F.struct("*").alias("doc"), language_of("text", model).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
                       & (F.col("found.usual") >= LEAST_USUAL_SHARE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and repeated rows once.

    Of near duplicates under one id, one stays; its other texts are not touched. Rows without an id
    are only dropped as repeats of each other.
    """
    groups = written(near_duplicate_rows(docs), "groups")
    copies = small_side(written(groups.where("first != row").select(F.col("row").alias("copy")).distinct(), "copies"))
    repeated = small_side(written(groups.groupBy(F.col("row").alias("again")).count().where("count > 1").select("again"), "repeated"))
    firsts = docs.join(copies, row_key() == copies["copy"], "left_anti")
    is_repeated = row_key() == repeated["again"]
    return firsts.join(repeated, is_repeated, "left_anti").unionByName(
        firsts.join(repeated, is_repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts; the character counts follow."""
    spans = find_secrets(docs.select(row_key().alias("key"), "text"), SECRET_RULES, id_col="key").where(F.size("spans") > 0)
    found = written(spans.dropDuplicates(["key"]), "secrets")  # span lists have any length: the join is chosen by bytes
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    masked = mask("doc.text", "spans")
    changed = F.col("doc").withField("text", masked).withField("n_chars", F.length(masked).cast(docs.schema["n_chars"].dataType))
    return (rows.join(found, F.col("row_key") == F.col("key"), "left")
            .select(F.when(F.col("spans").isNotNull(), changed).otherwise(F.col("doc")).alias("doc")).select("doc.*"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their targets; one cut by its budget stays whole."""
    sized = docs.select(row_key().alias("key"), "source", "text")
    mix = mix_sources(sized, SOURCE_WEIGHTS, total_share=1.5, max_epochs=2, id_col="key").where("taken > 0")
    copies = mix.groupBy("key").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    return (rows.join(copies, F.col("row_key") == F.col("key"))
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the token pieces of all documents into training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), SEQUENCE_LENGTH)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_to_weights),
    ("pack", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under `root`."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
