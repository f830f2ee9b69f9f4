"""Find personal data and the terms that give it away.

Protected entities (e-mail and IP addresses, card and phone numbers) are found by pattern.
The corpus then tells which other terms reveal them: a term that stands near an entity in
several documents and hardly anywhere else lets a reader infer the entity even when it is
masked. How much a term t reveals of an entity e is the share of e's self-information that
knowing t removes, 1 - log P(e|t) / log P(e), estimated from document counts. Wherever they
stand, terms above one threshold are generalised to a placeholder and terms above a higher one
are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.rows import read, row_key, saved, sized

# Possessive groups: same matches as greedy ones here, and no recursion on long runs. A match starts
# where a run of its characters starts, or where the match before ended: if it fails there, it fails
# from every later character of the run too, and trying them all takes hours on a very long one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without a match of this one has none of the pattern above either, and is cheap to tell.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][0-9\x20-]{13}", "phone": r"\+[0-9]"}
TERM = r"\p{L}{3,}"
CONTEXT_CHARS = 60      # how far from an entity a term still counts as standing near it
MIN_SUPPORT = 3         # documents in which a term must stand near the same entity
GENERALISE_AT = 0.90    # share of the entity's self-information
REMOVE_AT = 0.97
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"
PLACES = "array<struct<start:int,end:int,kind:string>>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(
        (x.cast("int") * 2) % 10 + F.when(x.cast("int") >= 5, 1).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: p.cast("double") <= 255)
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15)


def _matches(text: Column, kind: str, pattern: str, context: int) -> Column:
    """All matches in order with their code-point offsets and the text beside them.

    The pieces between the matches and the matches themselves add up to the text, so the
    offsets follow from their lengths in one pass.
    """
    pieces = F.split(text, pattern, -1)
    parts = F.arrays_zip(pieces.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.slice(pieces, 2, F.length(text) + 1).alias("next"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        part["value"].alias("value"), F.right(part["gap"], F.lit(context)).alias("before"),
                        F.left(part["next"], F.lit(context)).alias("after"))
        return F.when(part["value"].isNull(), acc).otherwise(
            F.struct(end.alias("at"), F.concat(acc["found"], F.array(span)).alias("found")))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found")), step)["found"]


def find_entities(text: Column, kind: str, context: int = CONTEXT_CHARS) -> Column:
    """Valid matches of one kind: leftmost, not overlapping; a match that fails is dropped, not retried."""
    found = F.filter(_matches(text, kind, PATTERNS[kind], context), lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(SPANS))


def _terms(text: Column) -> Column:
    """The distinct words of a text, each in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _near_terms(found: DataFrame, context: int) -> DataFrame:
    """The words beside each entity: key, entity, term."""
    spans = found.select("key", F.explode("entities").alias("s"))
    before = F.when(F.length("s.before") < context, F.col("s.before")).otherwise(
        F.regexp_replace("s.before", r"^\p{L}+", ""))  # the cut may have halved the outermost word
    after = F.when(F.length("s.after") < context, F.col("s.after")).otherwise(
        F.regexp_replace("s.after", r"\p{L}+$", ""))
    return spans.select("key", F.xxhash64("s.kind", F.lower("s.value")).alias("entity"),
                        F.explode(_terms(F.concat_ws(" ", before, after))).alias("term"))


def disclosing_terms(texts: DataFrame, found: DataFrame, context: int = CONTEXT_CHARS, min_support: int = MIN_SUPPORT,
                     threshold: float = GENERALISE_AT) -> DataFrame:
    """Terms that reveal an entity: entity, term, share (of the entity's self-information).

    `texts` has the column `body` for every document; `found` is the result of `entities_of`.
    A term is in at least as many documents as it stands near any entity in. That number bounds
    its shares from above, so words that stand near many entities drop out before the corpus is
    searched for the rest.
    """
    total = F.lit(float(max(found.count(), 1)))
    near = saved(_near_terms(found, context).select("key.id", "entity", "term").distinct())
    entity_docs = (found.select("key.id", F.explode("entities").alias("s"))
                   .select("id", F.xxhash64("s.kind", F.lower("s.value")).alias("entity")).distinct()
                   .groupBy("entity").agg(F.count("*").alias("entity_docs")))

    def share(term_docs: str) -> Column:
        given = F.least(F.lit(1.0), F.col("near_docs") / F.col(term_docs))
        return 1 - F.try_divide(F.log(given), F.log(F.col("entity_docs") / total))

    beside_any = near.select("id", "term").distinct().groupBy("term").agg(F.count("*").alias("beside_docs"))
    pairs = saved(near.groupBy("entity", "term").agg(F.count("*").alias("near_docs"))
                  .filter(F.col("near_docs") >= min_support)
                  .join(beside_any, "term").join(entity_docs, "entity").filter(share("beside_docs") >= threshold))
    terms = sized(pairs.select("term").distinct())
    term_docs = (texts.select(F.explode(_terms(F.col("body"))).alias("term"))
        .join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("term_docs")))
    return (pairs.join(term_docs, "term").select("entity", "term", share("term_docs").alias("share"))
            .filter(F.col("share") >= threshold))


def _places(text: Column, kinds: Column) -> Column:
    """Where a text has the words that are keys of the map `kinds`: start, end and kind, in order."""
    parts = F.arrays_zip(F.split(text, TERM, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(TERM), F.lit(0)).alias("word"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.length(part["word"])
        kind = F.try_element_at(kinds, F.lower(part["word"]))
        place = F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))
        return F.struct(end.alias("at"), F.when(kind.isNull(), acc["found"]).otherwise(
            F.concat(acc["found"], F.array(place))).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("found")), step)["found"]


def mark_terms(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """Every occurrence of the terms of `telling` (term, kind) in `texts` (key, body): key and terms, one row per key.

    A reader who knows what a term reveals learns it wherever the term stands, so the distance to
    the entity doesn't matter, nor whether the text has the entity at all.
    """
    held = sized(texts.select("key", F.explode(_terms(F.col("body"))).alias("term")).join(sized(telling), "term")
                 .groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("kinds")), F.size("kinds"))
    return texts.join(held, "key").select("key", _places(F.col("body"), F.col("kinds")).alias("terms")).dropDuplicates(["key"])


def entities_of(texts: DataFrame, context: int = CONTEXT_CHARS) -> DataFrame:
    """The protected entities of every row of `texts` (key, body), kinds in a fixed order."""
    return texts.select("key", F.concat(*(find_entities(F.col("body"), k, context) for k in PATTERNS)).alias("entities"))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The key and text (`body`, null as empty) of each row; other columns stay out of the way."""
    body = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(row_key(F.col(id_col), body).alias("key"), body.alias("body"))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", context: int = CONTEXT_CHARS,
               min_support: int = MIN_SUPPORT, generalise_at: float = GENERALISE_AT,
               remove_at: float = REMOVE_AT) -> DataFrame:
    """Everything to mask, one row per input row: `key`, `entities` and `terms`.

    `terms` holds kind (`term` to generalise, `removed` to take out), start and end, and
    never overlaps an entity. Offsets count code points, ends are exclusive. Null and empty
    texts have no spans; repeated rows get equal ones; rows that repeat an id count as one
    document in the estimates.
    """
    texts = keyed_texts(docs, id_col, text_col)
    found = saved(entities_of(texts, context))
    telling = disclosing_terms(texts, found, context, min_support, generalise_at)
    kind = F.when(F.max("share") >= remove_at, "removed").otherwise("term")
    marked = mark_terms(texts, telling.groupBy("term").agg(kind.alias("kind")))
    clear = F.filter(F.coalesce(F.col("terms"), F.array().cast(PLACES)),
                     lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])))
    return found.join(marked, "key", "left").select("key", "entities", clear.alias("terms"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`document` (the input row, all columns) and `clean_text`: entities and generalised terms
    replaced by their kind in brackets, removed terms gone."""
    spans = find_spans(docs, id_col, text_col, **options).dropDuplicates(["key"])
    marks = F.array_sort(F.concat(F.transform("entities", lambda s: F.struct(s["start"], s["end"], s["kind"])).cast(PLACES), "terms"))
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.struct("*").alias("document"), row_key(F.col(id_col), body).alias("key"), body.alias("body"))
            .join(spans.select("key", marks.alias("marks")), "key"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(F.col("body"), acc["at"] + 1, s["start"] - acc["at"])
        mark = F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.when(s["start"] < acc["at"], acc).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["out"], gap, mark).alias("out")))

    done = F.aggregate("marks", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return rows.select("document", "body", done.alias("done")).select(
        "document", F.concat("done.out", F.substring(F.col("body"), F.col("done.at") + 1, F.length("body"))).alias("clean_text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: counts of each kind of personal data, and every span to mask."""
    found = find_spans(read(spark, folder, "documents"))
    kinds = F.transform("entities", lambda s: s["kind"])
    counts = [(F.size("entities") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    base = _listed(F.col("entities"))
    by_kind = F.transform("terms", lambda t: F.struct(t["kind"].alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return found.select(F.col("key.id").alias("doc_id"), *counts, F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(_listed(F.array_sort(by_kind)), F.lit(""))).alias("spans"))
