"""Benchmark passages in documents, also with other numbers, names or units.

Texts become templates: numbers, capitalised words, and units after a number turn
into typed slots; other words are lower-cased, and
punctuation is dropped.  Every window of five template words of every document
is looked up among the benchmark's windows by hash.

Windows that line up with one copy of an item share an offset.  Within an offset,
each value of the item must stand for one value in the document ("3 apples, 3
pears" may become "7 apples, 7 pears", not "7 apples, 8 pears"); otherwise the
windows with slots do not count.  A document leaks an item when at least half of the
item's windows are found.

An item under five words is one window of all its words.  If all windows of an item
share one template, each position counts; and if that template holds fewer than
two plain words, as in a run of numbers, the values must be the item's own.

Only Spark expressions are used.  Items without a word are never found.  Rows that repeat an id are told apart by
their texts.  With an empty table nothing leaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.llm.texts import read_documents
from crowdline.operators.joins import small_side
from crowdline.sources.tables import read_table

WINDOW = 5
FOUND = 0.5
PLAIN_WORDS = 2
BROADCAST_ROWS = 1_000_000
# Hashes of 8 bytes each.
BROADCAST_HASHES = 5_000_000

UNITS = ("mm|cm|m|km|mg|g|kg|t|ml|l|s|h|min|mph|kmh|inch|inches|feet|foot|miles?|pounds?|ounces?|liters?|litres?|"
         "meters?|metres?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent")

# Marks put before a name and a unit; like digits, they sort before all letters.
NAME, UNIT = "\x01", "\x02"


def marked_words(text: Column, first_words: bool = True) -> Column:
    """The words of a text, lower-cased, slots starting with a mark or digit.

    A name may start a sentence, where an ordinary word is capitalised too;
    without ``first_words`` such words are taken as ordinary."""
    before = r"[ \n]" if first_words else r" (?<=[\p{Ll},;:] )"
    named = F.regexp_replace(F.concat(F.lit(" "), text), before + r"(?=\p{Lu}\p{Ll})", " " + NAME)
    measured = F.when(F.col("numbers"), F.regexp_replace(
        named, rf"(?<=\p{{N}}) ?\b(?=(?:{UNITS})\b)", " " + UNIT)).otherwise(named)
    words = F.split(F.lower(measured), rf"[^\p{{L}}\p{{N}}{NAME}{UNIT}]+")
    return F.filter(words, lambda w: w != "")


def template(words: Column) -> Column:
    """A hash per word, or a small number for the type of a slot."""
    return F.transform(words, lambda w: F.when(w >= "a", F.xxhash64(w))
                       .when(w.startswith(NAME), 1).when(w.startswith(UNIT), 2).otherwise(3))


def windows(codes: Column, length: int = WINDOW) -> Column:
    """The hash of each run of ``length`` template words, by position."""
    return F.when(F.size(codes) >= length, F.transform(
        F.sequence(F.lit(0), F.size(codes) - length),
        lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(length)))))


def with_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    return (texts.withColumn("numbers", F.col(text_col).rlike(r"\p{N}"))
            .withColumn("words", marked_words(F.col(text_col))).drop("numbers", text_col))


def value(word: Column) -> Column:
    """A slot's value without its mark."""
    return F.translate(word, NAME + UNIT, "")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id") -> DataFrame:
    """One row per document and item found in it: both ids, ``found`` (the share of
    the item's windows), ``changed`` (whether slot values differ) and ``text_hash``."""
    alike = F.size(F.array_distinct("windows")) == 1

    def runs(words: Column) -> Column:
        return F.coalesce(*(windows(template(words), n) for n in range(WINDOW, 0, -1)))

    # A copied sentence may start in lower case, so its windows are wanted both ways.
    items = (benchmark.select(F.col(item_col).alias("item_id"), F.col("text"), F.col("text").rlike(r"\p{N}").alias("numbers"))
             .select("item_id", marked_words(F.col("text")).alias("words"),
                     marked_words(F.col("text"), first_words=False).alias("plain_words"))
             .withColumn("windows", runs(F.col("words"))).withColumn("plain_windows", runs(F.col("plain_words")))
             .filter("windows IS NOT NULL")
             .withColumn("parts", F.when(alike, F.transform("windows", lambda w, i: i.cast("long"))).otherwise(
                 F.col("windows")))
             .withColumn("own_values", alike & (F.size(F.filter("words", lambda w: w >= "a")) < PLAIN_WORDS))
             .drop("plain_words").checkpoint())
    lengths = {WINDOW} | {row.n for row in items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("n"))
                          .distinct().collect()}
    wanted = items.select("item_id", F.size(F.array_distinct("parts")).alias("n_windows"),
                          F.posexplode(F.arrays_zip("windows", "plain_windows")).alias("item_at", "both")).select(
        "item_id", "n_windows", "item_at", F.explode(F.array_distinct(F.array("both.windows", "both.plain_windows"))).alias("window"))
    # With very many items, only the places that hold one of their windows are shuffled.
    known_windows = small_side(wanted.select("window").distinct(), BROADCAST_HASHES)

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
    hits = (with_words(texts).select("id", "text_hash", template(F.col("words")).alias("codes"))
            .select("id", "text_hash", F.explode(F.array(*(windows(F.col("codes"), n) for n in sorted(lengths)))).alias("runs"))
            .select("id", "text_hash", F.posexplode("runs").alias("at", "window"))
            .join(known_windows, "window", "left_semi").join(small_side(wanted), "window")
            .groupBy("id", "text_hash", "item_id", "n_windows", (F.col("at") - F.col("item_at")).alias("offset"))
            .agg(F.collect_set("item_at").alias("places"))
            .filter(F.size("places") >= F.least(F.lit(2), "n_windows")).checkpoint())
    close = (hits.groupBy("id", "text_hash", "item_id").agg(F.sum(F.size("places")).alias("n"),
                                                            F.first("n_windows").alias("n_windows"))
             .filter(F.col("n") >= FOUND * F.col("n_windows")).select("id", "text_hash", "item_id"))
    near = hits.join(close, [hits[c].eqNullSafe(close[c]) for c in ("id", "text_hash", "item_id")], "left_semi")

    suspects = near.select("id", "text_hash").distinct()
    known = small_side(suspects, BROADCAST_ROWS)
    suspect_words = with_words(texts.join(
        known, [texts[c].eqNullSafe(known[c]) for c in ("id", "text_hash")], "left_semi"))
    suspect_words = suspect_words.dropDuplicates(["id", "text_hash"]).select(
        F.col("id").alias("of"), F.col("text_hash").alias("of_text"), F.col("words").alias("doc_words"))
    compared = (near.join(suspect_words, F.col("id").eqNullSafe(F.col("of"))
                          & F.col("text_hash").eqNullSafe(F.col("of_text")))
                .join(small_side(items.select(F.col("item_id").alias("item"), F.col("words").alias("item_words"),
                                              "parts", "own_values")),
                      F.col("item_id").eqNullSafe(F.col("item"))))

    # Slot values that face each other: item value, document value.
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + WINDOW - 1))))
    faced = F.filter(F.transform(covered, lambda i: F.struct(
        F.get("item_words", i).alias("item"), F.get("doc_words", i + F.col("offset")).alias("doc"))),
        lambda pair: pair.item < "a")
    slots = F.array_distinct(F.transform(faced, lambda pair: F.struct(
        value(pair.item).alias("item"), value(pair.doc).alias("doc"))))
    consistent = F.size(slots) == F.size(F.array_distinct(F.transform(slots, lambda pair: pair.item)))
    plain = F.filter("places", lambda p: ~F.exists(
        F.slice("item_words", p + 1, WINDOW), lambda w: w < "a"))
    judged = compared.select(
        "id", "text_hash", "item_id", "n_windows", "own_values",
        F.transform(F.when(consistent, F.col("places")).otherwise(plain),
                    lambda p: F.get("parts", p)).alias("places"),
        F.exists(slots, lambda pair: pair.item != pair.doc).alias("changed")).filter("NOT (own_values AND changed)")
    return (judged.groupBy("id", "text_hash", "item_id", "n_windows")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"),
                 F.max("changed").alias("changed"))
            .filter(F.col("n") >= FOUND * F.col("n_windows"))
            .select(F.col("id").alias(id_col), "item_id",
                    F.least(F.col("n") / F.col("n_windows"), F.lit(1.0)).alias("found"), "changed", "text_hash"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The documents that leak no item, all columns unchanged."""
    leaks = find_leaks(docs, benchmark, id_col, text_col).select(
        F.col(id_col).alias("leak_id"), F.col("text_hash").alias("leak_text")).distinct().checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.xxhash64(text_col).alias("text_hash"))
    return rows.join(small_side(leaks, BROADCAST_ROWS), F.col("id").eqNullSafe(F.col("leak_id"))
                     & (F.col("text_hash") == F.col("leak_text")), "left_anti").select("row.*")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_documents(spark, root), read_table(spark, root, "benchmark")).select(
        "doc_id", "item_id", "found", "changed")
