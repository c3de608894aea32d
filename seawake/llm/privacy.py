"""Personal data: exact patterns, and terms that give a protected entity away.

Emails, IP addresses, card and phone numbers are found by pattern, each kind on its own:
leftmost matches that do not overlap; a match that fails its check is dropped and not tried
again. These are the protected entities.

Other words can reveal an entity without naming it. For a term t that occurs within
``REACH`` characters of entity c, the share of c's information that t discloses is
PMI(t; c) / IC(c), which is 1 when t occurs nowhere but near c and 0 when they are unrelated.
Both come from counts over the whole corpus. Terms above ``remove_at`` are removed, terms
above ``generalise_at`` become the general label ``[RELATED]``. Only pairs seen in at least
``min_contexts`` contexts count. Copies of a whole text add no context, since they prove nothing;
the same words around an entity in another text do.

Everything runs as DataFrame expressions. Null texts hold nothing and stay null; every row
is kept, repeated ones too. Places are code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.llm.tables import written

#: Kind and pattern, in the order in which results list them. A lookbehind keeps long runs
#: from being tried at each of their characters; possessive repeats need no stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
REACH = 48
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _passes(kind: str, match: Column) -> Column:
    """The check beyond the pattern: address parts to 255, card checksum, phone length."""
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        digits = F.regexp_replace(match, "[ -]", "")
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.regexp_replace(match, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _cut(df: DataFrame, pattern: dict[str, str | Column]) -> DataFrame:
    """Add for each kind its matches ``<kind>_found`` and the texts around them ``<kind>_parts``."""
    found = df.withColumns({f"{k}_found": F.regexp_extract_all("text", p if isinstance(p, Column) else F.lit(p), F.lit(0))
                            for k, p in pattern.items()})
    return found.withColumns({f"{k}_parts": F.when(F.size(f"{k}_found") > 0, F.split("text", p, -1))
                              for k, p in pattern.items()})


def _places(kind: str) -> Column:
    """The kept matches of one kind as ``,kind:start:end`` for each."""
    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair[f"{kind}_parts"])
        end = start + F.length(pair[f"{kind}_found"])
        entry = F.concat(F.lit(f",{kind}:"), start.cast("string"), F.lit(":"), end.cast("string"))
        return F.struct(end.alias("at"), F.concat(
            state["out"], F.when(_passes(kind, pair[f"{kind}_found"]), entry).otherwise("")).alias("out"))

    pairs = F.arrays_zip(f"{kind}_found", F.slice(f"{kind}_parts", F.lit(1), F.size(f"{kind}_found"))
                         .alias(f"{kind}_parts"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(f"{kind}_found") > 0,
                  F.aggregate(pairs, start, step, lambda state: state["out"])).otherwise("")


def _contexts(kind: str) -> Column:
    """Each kept entity of one kind with the text just before and after it."""
    around = F.transform(F.col(f"{kind}_found"), lambda found, i: F.struct(
        F.lower(found).alias("entity"), F.right(F.col(f"{kind}_parts")[i], F.lit(REACH)).alias("left"),
        F.left(F.col(f"{kind}_parts")[i + 1], F.lit(REACH)).alias("right"), _passes(kind, found).alias("kept")))
    return F.when(F.size(f"{kind}_found") > 0, F.filter(around, lambda x: x["kept"]))


def find_places(docs: DataFrame, kinds: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``text`` and for each kind its places, as ``,kind:start:end`` for each."""
    cut = _cut(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")), {k: PATTERNS[k] for k in kinds})
    return cut.select(id_col, "text", *(F.coalesce(_places(k), F.lit("")).alias(k) for k in kinds))


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the places of each kind, as text, the entities with their contexts, and a hash of the text."""
    cut = _cut(docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")), PATTERNS)
    near = F.flatten(F.filter(F.array(*(_contexts(k) for k in PATTERNS)), lambda x: x.isNotNull()))
    return cut.select(id_col, *(F.coalesce(_places(k), F.lit("")).alias(k) for k in PATTERNS), near.alias("near"),
                      F.xxhash64("text").alias("text_hash"))


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def revealing_terms(docs: DataFrame, entities: DataFrame, text_col: str = "text", generalise_at: float = 0.8,
                    remove_at: float = 0.95, min_contexts: int = 3, small: int = 10_000) -> DataFrame:
    """Terms that disclose an entity: ``term``, ``disclosure`` and whether to ``remove`` it.

    ``small`` bounds the candidate terms that are broadcast to count them in the corpus;
    more of them meet word counts of the whole corpus in a join.
    """
    seen = entities.select("text_hash", F.explode("near").alias("x")).select("text_hash", "x.*")
    # A word cut by the edge of the reach is no whole word, so the outermost one goes.
    left = F.slice(_words("left"), 2, REACH)
    right = F.slice(F.reverse(_words("right")), 2, REACH)
    own = F.xxhash64("text_hash", "left", "right")
    pairs = (seen.select("entity", own.alias("context"), F.explode(F.array_distinct(F.concat(left, right))).alias("term"))
             .where(F.length("term") > 1)
             .groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
             .groupBy("entity", "term").agg(F.sum("n").alias("near"), F.count("*").alias("contexts"))
             .where(F.col("contexts") >= min_contexts))
    pairs = written(pairs, "term-pairs")
    terms = written(pairs.select("term").distinct(), "terms")
    words = docs.select(F.explode(_words(F.col(text_col))).alias("term"))
    candidates = terms.count()
    if not candidates:
        return pairs.selectExpr("term", "0D AS disclosure", "false AS remove").where(F.lit(False))
    if candidates <= small:
        words = words.join(F.broadcast(terms), "term", "left_semi")
    used = words.groupBy("term").agg(F.count("*").alias("used"))
    rarity = seen.groupBy("entity").agg(F.count("*").alias("named"))
    total = docs.agg(F.sum(F.length(text_col)).alias("chars"))
    share = 1 - F.log(F.greatest(F.col("used") / F.col("near"), F.lit(1.0))) / F.log(F.col("chars") / F.col("named"))
    return (pairs.join(used, "term").join(rarity, "entity").join(F.broadcast(total))
            .groupBy("term").agg(F.max(share).alias("disclosure"))
            .where(F.col("disclosure") >= generalise_at)
            .withColumn("remove", F.col("disclosure") >= remove_at))


def _term_pattern(terms: str) -> Column:
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?![\p{L}@])"))


def documents_with_terms(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of documents that hold revealing terms, with those to remove and those to generalise."""
    words = docs.select(id_col, F.explode(F.array_distinct(_words(F.col(text_col)))).alias("term"))
    of = lambda remove: F.array_sort(F.collect_set(F.when(F.col("remove") == F.lit(remove), F.col("term"))))
    return (words.join(terms, "term").groupBy(id_col)
            .agg(of(True).alias("removed_terms"), of(False).alias("general_terms")))


def _masked(kind: str) -> Column:
    """The text with each kept match of one kind replaced by its kind."""
    def piece(part: Column, i: Column) -> Column:
        found = F.col(f"{kind}_found")[i]
        shown = F.when(_passes(kind, found), F.lit(f"[{kind.upper()}]")).otherwise(found)
        return F.concat(part, F.when(i < F.size(f"{kind}_found"), shown).otherwise(""))

    return F.array_join(F.transform(F.col(f"{kind}_parts"), piece), "")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of the documents, with entities and revealing terms taken out of the text."""
    terms = written(revealing_terms(docs, written(find_entities(docs, id_col, text_col), "entities"), text_col), "revealing")
    # Packed away, the documents' own columns can have any names.
    kept = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    for kind, pattern in PATTERNS.items():
        cut = _cut(kept, {kind: pattern})
        kept = (cut.withColumn("text", F.when(F.size(f"{kind}_found") > 0, _masked(kind)).otherwise(F.col("text")))
                .drop(f"{kind}_found", f"{kind}_parts"))
    if terms.count():
        kept = kept.join(documents_with_terms(docs, terms, id_col, text_col).withColumnRenamed(id_col, "id"), "id", "left")
        for column, label in (("removed_terms", ""), ("general_terms", "[RELATED]")):
            kept = kept.withColumn("text", F.when(F.size(column) > 0, F.regexp_replace(
                "text", _term_pattern(column), F.lit(label))).otherwise(F.col("text")))
    return kept.select(*((F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document counts of each kind, a digest of their places, and all places with those of terms."""
    entities = written(find_entities(docs, id_col, text_col), "entities")
    terms = written(revealing_terms(docs, entities, text_col), "revealing")
    places = entities.drop("near")
    if terms.count():
        held = documents_with_terms(docs, terms, id_col, text_col)
        found = docs.select(id_col, F.col(text_col).alias("text")).join(held, id_col).withColumn(
            "pattern", _term_pattern(F.concat("removed_terms", "general_terms")))
        found = (_cut(found, {"term": F.col("pattern")}).select(id_col, F.xxhash64("text").alias("text_hash"), _places("term").alias("term"))
                 .groupBy(id_col, "text_hash").agg(F.first("term").alias("term")))
        # Rows that repeat an id may differ in text, so the text decides too.
        places = places.join(found, [id_col, "text_hash"], "left")
    else:
        places = places.withColumn("term", F.lit(""))
    joined = lambda kinds: F.substring(F.concat(*(F.coalesce(k, F.lit("")) for k in kinds)), 2, 2_000_000_000)
    return places.select(
        id_col, *((F.size(F.split(k, ",")) - 1).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(joined(PATTERNS), 256).alias("base_sha256"), joined([*PATTERNS, "term"]).alias("spans"))
