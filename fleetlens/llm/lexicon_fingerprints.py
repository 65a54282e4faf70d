"""Document fingerprints from randomised lexicons (I-Match).

The lexicon holds the words of middling document frequency: frequent words say nothing
about a text, rare ones are mostly slips. A text's lexicon words are sorted and hashed as
a whole, and again for random parts of the lexicon: each draw has nested parts, from a
quarter of the words down to one in 1,024. The smallest part of a draw that holds a word of
either text holds few of them, so its hashes agree about as often as the texts share words.
The share of draws that agree there grades likeness for short and long texts alike.

Everything is built from column functions. A word in the lexicon occurs in at least
``LEAST_SHARE`` of all documents, so the lexicon has at most ``1 / LEAST_SHARE`` times the
mean number of distinct words of a document, whatever the size of the corpus.

A text with too few lexicon words (a very short one, or one of a group of copies so large
that all its words are frequent) keeps all its words. A null text counts as empty; the
fingerprint of a text without words has no hashes. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize

LEAST_SHARE, MOST_SHARE = 0.002, 0.1
# Texts with a smaller part of their words in the lexicon keep all words.
LEAST_KEPT = 0.1
DRAWS = 20
# A word is in a part of a draw when these bits of its hash are zero.
PART_BITS = (0x3, 0xF, 0x3F, 0xFF, 0x3FF)
SLOTS = 1 << 14
WHITE = r"[\x20\x09-\x0D]+"
NEIGHBOURS_A_RANGE = 4000
MOST_RANGES = 4000


def distinct_terms(text: Column) -> Column:
    """Sorted 64-bit hashes of a text's distinct lower-case words."""
    words = F.array_remove(F.split(F.lower(text), WHITE), "")
    return F.sort_array(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def build_lexicon(docs: DataFrame, text_col: str = "text", least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> DataFrame:
    """One row ``lexicon``: the words whose share of all documents lies in the band, dealt
    over ``SLOTS`` short lists by their hash so that a lookup reads one list."""
    total = docs.count()
    terms = docs.select(F.explode(distinct_terms(F.col(text_col))).alias("term")).groupBy("term").count()
    band = terms.where(F.col("count").between(least_share * total, most_share * total))
    slot = F.pmod("term", F.lit(SLOTS))
    empty = docs.sparkSession.range(SLOTS).select(F.col("id").alias("slot"), F.lit(None).cast("long").alias("term"))
    lists = band.select(slot.alias("slot"), "term").union(empty).groupBy("slot").agg(F.collect_list("term").alias("terms"))
    return materialize(lists.agg(F.transform(F.sort_array(F.collect_list(F.struct("slot", "terms"))), lambda x: x["terms"]).alias("lexicon")),
                       "lexicon")


def with_fingerprint(df: DataFrame, text_col: str, lexicon: DataFrame, output: str) -> DataFrame:
    """Add ``output``: the hash of all kept words, then one per lexicon part, 0 where the text has no word in it."""
    found, words, parts = (f"{output}_{x}" for x in ("found", "words", "parts"))

    def known(term: Column) -> Column:
        return F.array_contains(F.element_at("_lexicon", (F.pmod(term, F.lit(SLOTS)) + 1).cast("int")), term)

    # Terms and lexicon are each named once, so Spark reads the lexicon in place instead of copying it into every row.
    terms = F.array(distinct_terms(F.coalesce(text_col, F.lit(""))))
    df = df.withColumn("_lexicon", lexicon.scalar())
    df = df.withColumn(found, F.transform(terms, lambda t: F.struct(t.alias("all"), F.filter(t, known).alias("kept")))[0]).drop("_lexicon")
    few = F.size(f"{found}.kept") < LEAST_KEPT * F.size(f"{found}.all")
    df = df.withColumn(words, F.when(few, F.col(f"{found}.all")).otherwise(F.col(f"{found}.kept")))
    nested = f"""flatten(transform(sequence(1, {DRAWS}), draw -> slice(aggregate(array({", ".join(map(str, PART_BITS))}), array(`{words}`),
        (held, bits) -> concat(held, array(filter(element_at(held, -1), t -> (xxhash64(t, draw) & bits) = 0)))), 2, {len(PART_BITS)})))"""
    df = df.withColumn(parts, F.concat(F.array(words), F.expr(nested)))
    hashes = F.transform(parts, lambda p: F.when(F.size(p) == 0, 0).otherwise(F.shiftright(F.xxhash64(p), 32).cast("int")))
    return df.withColumn(output, hashes).drop(found, words, parts)


def likeness(a: str, b: str) -> Column:
    """Share of draws whose smallest part with a word of either text has equal hashes (0 to 1); 1 for equal fingerprints."""
    n = len(PART_BITS)
    agreeing = F.expr(f"""size(filter(transform(array(zip_with(`{a}`, `{b}`, (x, y) -> if(x = 0 AND y = 0, NULL, x = y))), same ->
        transform(sequence(0, {DRAWS - 1}), draw -> coalesce(
            try_element_at(filter(slice(same, draw * {n} + 2, {n}), s -> s IS NOT NULL), -1), same[0], false)))[0], agrees -> agrees))""")
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(agreeing / DRAWS)


def fingerprint_text(hashes: str) -> Column:
    """Hashes in hexadecimal, separated by dots; nothing stands for a part without words."""
    return F.array_join(F.transform(hashes, lambda h: F.when(h == 0, "").otherwise(F.substring(F.hex(h.cast("long")), -8, 8))), ".")


def with_next(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row that follows in descending id order (after
    the last one, the first). Rows without an id come last; equal ids are ordered by their text.

    Rows are dealt to ranges of ids. The greatest id of each range also follows the smallest
    one of the range above, so a copy of that row goes there."""
    ranges = min(MOST_RANGES, df.count() // NEIGHBOURS_A_RANGE + 1)
    ends = df.agg(F.percentile_approx(id_col, [k / ranges for k in range(1, ranges + 1)], 20 * ranges).alias("ends")).first()["ends"]
    ends = F.array(*[F.lit(e) for e in sorted(set(ends or []))]).cast("array<long>")
    below = F.coalesce(F.size(F.filter(ends, lambda e: e < F.col(id_col))), F.lit(0))
    above = F.when(F.array_contains(ends, F.col(id_col)), F.pmod(F.col("_range") + 1, F.size(ends)))
    dealt = df.withColumn("_range", F.when(F.col(id_col).isNull(), 0).otherwise(below))
    places = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy")), F.struct(above.alias("range"), F.lit(True).alias("copy")))
    dealt = dealt.withColumn("_place", F.explode(places)).where("_place.range IS NOT NULL")
    order = Window.partitionBy("_place.range").orderBy("_place.copy", F.col(id_col).desc_nulls_last(), *[F.xxhash64(c) for c in columns])
    following = dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where("NOT _place.copy").drop("_range", "_place")


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version whose last half comes from the next document."""
    lexicon = build_lexicon(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = with_next(with_fingerprint(rows, "text", lexicon, "hashes"), "doc_id", ["text", "hashes"]).fillna("", ["text", "next_text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_fingerprint(rows.withColumn("edited", edited), "edited", lexicon, "edited_hashes")
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint_text("hashes").alias("fingerprint"), fingerprint_text("edited_hashes").alias("edited_fingerprint"),
                       likeness("hashes", "edited_hashes").alias("near_edited"),
                       F.coalesce(likeness("hashes", "next_hashes"), F.lit(0.0)).alias("near_next"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how like their edited versions and their neighbours they are."""
    return edit_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
