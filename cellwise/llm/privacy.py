r"""Personal data in texts, and words that give away whose data it is.

Addresses, numbers and the like are found by pattern and are the protected
entities.  A word in the same document can reveal an entity even where that is
blacked out, such as the name of a mail address's owner.  How much it reveals is
estimated from the whole corpus: the pointwise mutual information between word
and entity, as a share of the information in the entity itself.  At 1 the word
never occurs without the entity.  Words beyond a threshold are removed, those
beyond a lower one are generalised.

A rare word may stand beside an entity by chance, and copies of one text repeat
that chance.  So the joint count is taken over different contexts of the word,
less one standard deviation, which leaves nothing of a single one.  Only a word
that the entity itself contains, such as a name in a mail address, needs no
second document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellwise.llm.texts import read_table, same, saved

_LOCAL = "A-Za-z0-9._%+-"

# Kinds in the order in which they are listed.  Possessive repeats and the look-behind keep long runs of letters or
# digits linear: a match begins where a run does, or where the match before it ended.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
GENERALISE, REMOVE = 0.6, 0.8  # share of an entity's information that a word gives away
LEAST_NAME = 3  # letters of a name in a mail address

_LETTERS = r"\p{L}\p{N}"
_EDGES = rf"(?<=[{_LETTERS}])(?=[^{_LETTERS}])|(?<=[^{_LETTERS}])(?=[{_LETTERS}])"


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    parts = F.transform(F.split(match, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    small = F.forall(parts, lambda p: (F.length(p) < 4) & (F.coalesce(F.substr(p, F.lit(1), F.lit(3)).try_cast("int"), F.lit(0)) <= 255))
    return (F.when(kind == "ip", small).when(kind == "card", n.between(13, 19) & _luhn(F.substr(digits, F.lit(1), F.lit(19))))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, id, kind, start, end, entity, names, text`` for every entity, and one row without kind for each text.

    Only the row without kind has the text, and only if something in it looks like an entity.  ``row`` tells rows with
    equal ids apart; ``names`` are the words of a mail address before its ``@``.
    """
    text = F.coalesce(text_col, F.lit(""))
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    parts = {}
    for kind, pattern in PATTERNS.items():
        parts[f"{kind}_match"] = F.regexp_extract_all(text, F.lit(pattern), 0)
        parts[f"{kind}_gap"] = F.split(text, pattern, -1)
    parts = {name: F.when(needs.get(name.split("_")[0], F.lit(True)), part) for name, part in parts.items()}
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text.alias("text"), *(part.alias(name) for name, part in parts.items()))

    def each(kind: str) -> Column:
        match, gap = F.col(f"{kind}_match"), F.col(f"{kind}_gap")
        around = F.arrays_zip(match.alias("match"), F.slice(gap, F.lit(1), F.size(match)).alias("before"))
        return F.transform(around, lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), x["match"].alias("match"), F.char_length(x["before"]).cast("long").alias("gap")))

    none = F.array(F.lit(None).cast("struct<kind:string,i:int,match:string,gap:bigint>"))
    rows = rows.select("row", "id", "text", F.flatten(F.array_compact(F.array(none, *map(each, PATTERNS)))).alias("found"))
    rows = rows.select("row", "id", F.when(F.size("found") > 1, F.col("text")).alias("text"), F.explode("found").alias("m"))
    rows = rows.select("row", "id", F.when(F.col("m.kind").isNull(), F.col("text")).alias("text"), "m.*")
    length = F.char_length("match")
    parts = F.split(F.lower(F.substring_index("match", "@", 1)), rf"[^{_LETTERS}]+")
    names = F.when(F.col("kind") == "email", F.transform(F.filter(parts, lambda w: F.char_length(w) >= LEAST_NAME), lambda w: F.xxhash64(w)))
    end = F.sum(F.col("gap") + length).over(W.partitionBy("row", "kind").orderBy("i"))
    return (rows.withColumn("end", end).where(F.col("kind").isNull() | _valid(F.col("kind"), F.col("match")))
            .select("row", "id", "kind", (F.col("end") - length).alias("start"), "end", F.xxhash64("kind", F.lower("match")).alias("entity"), names.alias("names"), "text"))


def _placed_words(entities: DataFrame) -> DataFrame:
    """``row, word, context, start, end`` for every word of the texts that hold entities; two words on each side are its context."""
    rows = entities.where(F.col("kind").isNotNull()).select("row").distinct()
    pieces = entities.where(F.col("text").isNotNull()).join(rows, "row", "left_semi").select("row", F.posexplode(F.split("text", _EDGES, -1)).alias("i", "piece"))
    word = F.when(F.col("piece").rlike(rf"^[{_LETTERS}]"), F.xxhash64(F.lower("piece")))
    order = W.partitionBy("row").orderBy("i")
    # Words alternate with what is between them, so the two words on each side are two and four pieces away.
    beside = [F.coalesce(step("word", away).over(order), F.lit(0)) for step in (F.lag, F.lead) for away in (2, 4)]
    return (pieces.select("row", "i", word.alias("word"), F.char_length("piece").cast("long").alias("n"))
            .withColumns({"end": F.sum("n").over(order), "context": F.xxhash64(*beside)}).where(F.col("word").isNotNull())
            .select("row", "word", "context", (F.col("end") - F.col("n")).alias("start"), "end"))


def revealing_words(docs: DataFrame, entities: DataFrame, placed: DataFrame, text_col: str = "text") -> DataFrame:
    """``row, word, share``: how much a word gives away of an entity in the same text, from ``GENERALISE`` on.

    Words and entities count once a document, over all documents.  As a word can't occur with an entity more often than
    the entity itself does, a share of ``GENERALISE`` needs ``n_word <= n ** (1 - GENERALISE) * n_entity ** GENERALISE``.
    More frequent words are left out before pairs are counted, which loses none.
    """
    own = entities.where(F.col("kind").isNotNull()).select("row", "entity", "names").distinct()
    own = own.join(own.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")), "entity")
    words = F.array_distinct(F.transform(F.split(F.coalesce(text_col, F.lit("")), rf"[^{_LETTERS}]+"), F.lower))
    all_words = docs.select(F.explode(words).alias("w")).groupBy(F.xxhash64("w").alias("word")).agg(F.count(F.lit(1)).alias("n_word"))
    total = docs.agg(F.count(F.lit(1)).alias("n"))  # one row
    bound = F.pow("n", F.lit(1 - GENERALISE)) * F.pow("n_entity", F.lit(GENERALISE)) * (1 + 1e-9)
    # The first and the last context by hash tell the word's places in one document from those in another.
    words = placed.groupBy("row", "word").agg(F.xxhash64(F.min("context"), F.max("context")).alias("context"))
    pairs = saved(words.join(all_words, "word").join(own, "row").join(F.broadcast(total), F.lit(True))
                  .where((F.col("n_word") <= bound) & (F.col("n_entity") < F.col("n")))
                  .withColumn("named", F.coalesce(F.array_contains("names", F.col("word")), F.lit(False))).drop("names"), "word-pairs")
    contexts = F.countDistinct("context")
    both = F.when(F.max("named"), F.count(F.lit(1))).otherwise(contexts - F.sqrt(contexts))
    share = F.log(F.col("n_both") * F.col("n") / F.col("n_word") / F.col("n_entity")) / F.log(F.col("n") / F.col("n_entity"))
    telling = (pairs.groupBy("entity", "word", "n", "n_word", "n_entity").agg(both.alias("n_both")).where("n_both > 0")
               .select("entity", "word", share.alias("share")).where(F.col("share") >= GENERALISE))
    return pairs.select("row", "entity", "word").join(telling, ["entity", "word"]).groupBy("row", "word").agg(F.max("share").alias("share"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every row of ``docs``; spans have ``rank, start, end, kind, removed`` in that order.

    ``rank`` is the place of the kind in ``KINDS``; places count code points from 0, ``end`` exclusive.
    Null texts are empty and have no spans.
    """
    entities = saved(find_entities(docs, id_col, text_col), "entities")
    placed = saved(_placed_words(entities), "placed-words")
    words = placed.join(revealing_words(docs, entities, placed, text_col), ["row", "word"])
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    ids = entities.where(F.col("kind").isNull()).select("row", "id")
    both = (entities.select("row", "id", "kind", "start", "end", F.lit(True).alias("removed"))
            .unionByName(words.join(ids, "row").select("row", "id", F.lit("term").alias("kind"), "start", "end", (F.col("share") >= REMOVE).alias("removed"))))
    # Words inside an entity go with it.
    covered = F.max(F.when(F.col("kind") != "term", F.col("end"))).over(W.partitionBy("row").orderBy("start"))
    both = both.withColumn("covered", covered).where(F.col("kind").isNull() | (F.col("kind") != "term") | F.col("covered").isNull() | (F.col("start") >= F.col("covered")))
    span = F.when(F.col("kind").isNotNull(), F.struct(rank.alias("rank"), "start", "end", "kind", "removed"))
    return both.groupBy("row", "id").agg(F.array_sort(F.collect_list(span)).alias("spans")).select(F.col("id").alias(id_col), "spans")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with each entity replaced by its kind, revealing words removed, and less revealing ones as ``[word]``."""
    spans = personal_data(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("__id"), F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"], s["removed"]))).alias("__spans"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        sign = F.when(span["kind"] != "term", F.concat(F.lit("["), span["kind"], F.lit("]"))).when(span["removed"], "").otherwise("[word]")
        kept = F.substr("text", (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["done"].alias("done"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["done"], kept, sign).alias("done")))

    clean = F.aggregate("__spans", start, cut, lambda s: F.concat(s["done"], F.substr("text", (s["at"] + 1).cast("int"))))
    joined = docs.join(spans, same(docs.doc_id, spans["__id"]), "left")
    return joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
