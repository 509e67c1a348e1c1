"""Secret scan of whole texts through a trigram index.

From each rule's regular expression follow literal strings of which one must occur in any match;
a text can only match if it holds all trigrams of one of them. The index lists, for every trigram
that some rule needs, the documents that hold it. A rule's candidates are the documents found in
the lists of all trigrams of one of its strings, and only they are searched with the expression.
A rule without such a string is searched for in every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgap.llm.storage import written

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of `pattern` whose `group` has at least `min_chars`."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


def _strings(items: list) -> set[str] | None:
    """All strings a parsed expression can match, lower-cased; None if there are too many."""
    found = {""}
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            new = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            new = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            new = _strings(value[-1])
        elif name == "BRANCH":
            branches = [_strings(b) for b in value[1]]
            new = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            new = _strings(value[2])
            new = new and new | {""}
        else:
            new = None
        if new is None or len(new) * len(found) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in new}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which a matching text, lower-cased, holds at least one in full.

    Empty if no part of the expression forces a trigram. Of several parts that do, the one with
    the longest strings is used.
    """
    options, run = [], []
    for item in [*regex_parser.parse(pattern), None]:
        if item is not None and _strings([*run, item]) is not None:
            run.append(item)
            continue
        options.append(_strings(run) or {""})
        run = [item] if item is not None and _strings([item]) is not None else []
    best = max(options, key=lambda strings: min(map(len, strings)))
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in best}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def candidates(docs: DataFrame, rules: list[Rule], id_col: str, text_col: str) -> DataFrame | None:
    """(id, kinds): documents that the index leaves for the rules with mandatory trigrams."""
    needs = [(r.kind, i, t, len(s)) for r in rules for i, s in enumerate(trigram_query(r.pattern)) for t in s]
    if not needs:
        return None
    low = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("low"))
    held = [F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in sorted({n[2] for n in needs})]
    postings = low.select("id", F.array_compact(F.array(*held)).alias("held")).select(
        "id", F.explode("held").alias("trigram"))
    query = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(i).alias("string"), F.lit(t).alias("trigram"), F.lit(n).alias("needed"))
        for k, i, t, n in needs])))
    return (postings.join(F.broadcast(query), "trigram")  # a few rows per rule
            .groupBy("id", "kind", "string", "needed").agg(F.size(F.collect_set("trigram")).alias("n"))
            .where(F.col("n") == F.col("needed"))
            .groupBy("id").agg(F.collect_set("kind").alias("kinds")))


def _matches(rule: Rule, text: Column, wanted: Column) -> Column:
    """Lengths of the matches, of the text before each, and of the rule's group, if there are any."""
    pattern = F.lit(rule.pattern)
    lengths = [F.transform(parts, F.length) for parts in
               (F.split(text, rule.pattern), F.regexp_extract_all(text, pattern, F.lit(0)),
                F.regexp_extract_all(text, pattern, F.lit(rule.group)))]
    found = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.min_chars).alias("least"),
                     F.arrays_zip(*[x.alias(n) for x, n in zip(lengths, ("gap", "size", "value"))]).alias("parts"))
    return F.when(wanted & F.rlike(text, pattern), found)


def find_secrets(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) per document row: spans are (start, rank, end, kind) by start, then rule order.

    Positions count code points, the end is exclusive. Null and empty texts have no spans;
    repeated rows are scanned each; other columns are left out. Positions follow from running
    sums over the lengths of the matches and the texts between them, so a text may hold any
    number of matches.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = candidates(docs, rules, id_col, text_col)
    if chosen is not None:
        # Written, its size is known, and few candidates go to the texts instead of the texts to them.
        chosen = written(chosen.withColumnRenamed("id", "candidate"), "secret-candidates")
        texts = texts.join(chosen, F.col("id").eqNullSafe(F.col("candidate")), "left")
    scanned = [_matches(r, F.col("text"), F.array_contains("kinds", r.kind) if trigram_query(r.pattern) else F.lit(True))
               for r in rules]
    found = written(texts.select("id", F.monotonically_increasing_id().alias("row"),
                                 F.array_compact(F.array(*scanned)).alias("found")), "secret-matches")
    parts = (found.select("row", F.inline("found")).select("row", "kind", "least", F.posexplode("parts").alias("at", "part"))
             .select("row", "kind", "least", "at", "part.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far)
    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    spans = (parts.withColumn("end", end).where(F.col("value") >= F.col("least"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("end") - F.col("size")).alias("start"), rank.alias("rank"), "end", "kind"))).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    return (found.select("id", "row").join(spans, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans")))


def mask(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by `mark`."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        upto = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], upto, F.lit(mark))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
