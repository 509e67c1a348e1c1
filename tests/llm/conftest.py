"""A small made-up corpus with odd rows: nulls, empty and very long texts, copies and clashing columns."""

import random

import pytest

CLASHING = ("id", "row", "length", "size", "key", "place", "spans", "class", "known", "part", "candidate", "name")
LETTERS = {"en": "the of and ing tion wh th er re on", "de": "sch ein der die ung heit ü ä ß tz", "fr": "eau les des ou é è que ont ais ment"}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    parts = LETTERS[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def made_documents() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars)"""
    rng = random.Random(5)
    texts: list[tuple[str | None, str | None]] = []
    for i in range(150):
        lang = ("en", "de", "fr")[i % 3]
        texts.append((sentence(rng, lang, rng.choice([3, 40, 60, 300, 700, 1500])), lang))
    for i in range(0, 60, 3):  # near copies and copies that differ only in case and white space
        words = texts[i][0].split(" ")
        words[len(words) // 2] = "changed"
        texts.append((" ".join(words), "en"))
        texts.append((texts[i][0].upper().replace(" ", "\n\t"), None))
    texts += [(None, "en"), (None, None), ("", "en"), (" \n\t ", "de"), ("12 34 !?", "fr"), ("a", "en"), ("one two", None),
              ("one two", "en"), ("日本語 テキスト 𝄞 x", None), (sentence(rng, "de", 60_000), "de")]
    rows = [(i * 3 + 1, text, lang, None if i % 17 == 0 else f"src{i % 4}", len(text or ""))
            for i, (text, lang) in enumerate(texts)]
    return rows + [rows[1], rows[1], (None, "a row without an id has six words", "en", "src0", 33)]


def write_table(spark, rows, schema, root, name):
    frame = spark.createDataFrame(rows, schema)
    for column in CLASHING:
        frame = frame.withColumn(column, frame[frame.columns[0]].cast("string"))
    frame.repartition(3).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="session")
def documents():
    return made_documents()


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory, documents):
    """Folder with the documents table."""
    root = tmp_path_factory.mktemp("corpus")
    write_table(spark, documents, "doc_id long, text string, lang string, source string, n_chars long", root, "documents")
    return str(root)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    """The same tables without rows."""
    root = tmp_path_factory.mktemp("empty")
    write_table(spark, [], "doc_id long, text string, lang string, source string, n_chars long", root, "documents")
    write_table(spark, [], "vec_id long, embedding array<float>", root, "embeddings")
    write_table(spark, [], "page_id long, url string, html string", root, "pages")
    return str(root)
