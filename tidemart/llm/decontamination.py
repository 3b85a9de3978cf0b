"""Documents that contain passages of benchmark items.

An item is cut into windows of consecutive words; a window occurs in a document when all its words
follow each other there. The search is a prefix-filtered join: since a window must be contained
whole, any one of its words is a necessary one, so only the word that is rarest in the corpus is
joined with the words of the documents. Positions leave one place for each window and word, length
bounds drop places that stick out of the document, and comparing the words there decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.frames import free_names, read_table, small, stored

WINDOW = 13
# A document is contaminated when one word in this many, or more, lies in an occurrence.
HIT_RATIO = 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# All ASCII characters but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    """Words as written; an empty one stands before or after separators at the ends of a text.

    To be exploded with outer functions: for others Spark adds a filter that splits the text again.
    """
    return F.split(text, SEPARATORS)


def _folded(words: Column) -> Column:
    return F.transform(words, lambda word: F.translate(word, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, A-Z as a-z."""
    return F.filter(_folded(_split(text)), lambda word: word != "")


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    words = _split(text)
    ends = F.when(words[0] == "", 1).otherwise(0) + F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
    return F.when(text.isNull(), 0).otherwise(F.size(words) - ends)


def item_windows(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``words`` of each distinct window and ``item_ids`` that have it, as text.

    An item of fewer words than ``window``, but not of none, is one window.
    """
    split = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"),
                         words_of(F.col(text)).alias("all")).where(F.size("all") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    return (split.withColumn("start", starts)
            .groupBy(F.slice("all", F.col("start"), window).alias("words"))
            .agg(F.collect_set("item_id").alias("item_ids")))


def anchored(windows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """``windows`` with ``anchor``, its word with the fewest occurrences in ``docs``, and ``ahead``,
    the number of words before it. Here all letters count in lower case."""
    vocabulary = stored(windows.select(F.explode("words").alias("word"))
                        .select(F.lower("word").alias("word")).distinct(), "vocabulary")
    counts = (docs.select(F.explode_outer(_split(F.col(text))).alias("word")).select(F.lower("word").alias("word"))
              .join(small(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n")))
    ranked = (windows.select("words", "item_ids", F.posexplode("words").alias("ahead", "word"))
              .withColumn("word", F.lower("word"))
              .join(counts, "word", "left")
              .groupBy("words").agg(F.first("item_ids").alias("item_ids"),
                                    F.min(F.struct(F.coalesce("n", F.lit(0)), "ahead", "word")).alias("rarest")))
    return ranked.select("words", "item_ids", "rarest.ahead", F.col("rarest.word").alias("anchor"))


def occurrences(docs: DataFrame, items: DataFrame, keys: list[str], text: str = "text",
                window: int = WINDOW) -> DataFrame:
    """``keys``, ``start`` (from 0), ``length`` and ``item_ids`` of each window found in ``docs``."""
    windows = stored(item_windows(items, window), "windows")
    search = stored(anchored(windows, docs, text), "anchors")
    search = search.select("item_ids", "ahead", "anchor", F.size("words").alias("length"),
                           F.array_join("words", " ").alias("phrase"))
    # The join ignores the case of all letters, a wider match; the comparison folds only A-Z. Its
    # condition has no lambda function: with one, Spark would copy all words of a document for each.
    places = (docs.select(*keys, _split(F.col(text)).alias("doc_words"))
              .select(*keys, "doc_words", F.posexplode_outer("doc_words").alias("place", "word")))
    start = F.col("place") - F.col("ahead")
    fits = (start >= 0) & (start + F.col("length") <= F.size("doc_words"))
    found = F.slice("doc_words", F.greatest(start, F.lit(0)) + 1, F.col("length"))
    same = F.translate(F.array_join(found, " "), UPPER, LOWER) == F.col("phrase")
    blank = F.when(F.col("doc_words")[0] == "", 1).otherwise(0)
    return (places.join(small(search), (F.lower("word") == F.col("anchor")) & fits & same)
            .select(*keys, (start - blank).alias("start"), "length", "item_ids"))


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  window: int = WINDOW, hit_ratio: int = HIT_RATIO) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per row.

    ``n_hit`` counts the words inside any occurrence of a window, each once; ``item_ids`` are the
    items with occurring windows, as sorted text. Texts count whole, however long. Null and empty ones have no words and are clean.
    Repeated rows get equal results; rows are told apart by id and ``text_key``, a hash of the text.
    Items without text are ignored; those without an id share an empty one.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    found = stored(occurrences(texts, items, ["doc_id", "text_key"], window=window).distinct(), "occurrences")
    keys = [F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")]
    hits = (found.select(*keys, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
            .distinct().groupBy("hit_id", "hit_key").agg(F.count("*").alias("n_hit")))
    of = (found.select(*keys, F.explode("item_ids").alias("item_id")).distinct()
          .groupBy(F.col("hit_id").alias("of_id"), F.col("hit_key").alias("of_key"))
          .agg(F.sort_array(F.collect_list("item_id")).alias("item_ids")))
    counted = texts.select("doc_id", "text_key", word_count(F.col("text")).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (counted
            .join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
            .join(of, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")), "left")
            .select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"),
                    n_hit.cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (n_hit * hit_ratio >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      window: int = WINDOW, hit_ratio: int = HIT_RATIO) -> DataFrame:
    """``docs`` without the contaminated ones; columns and clean rows stay as they are."""
    gone_id, gone_key = free_names(docs, "_gone_id", "_gone_key")
    gone = stored(contamination(docs, items, doc_id, text, window, hit_ratio).where("contaminated")
                  .select(F.col("doc_id").alias(gone_id), F.col("text_key").alias(gone_key)).distinct(), "contaminated")
    return docs.join(gone, F.col(doc_id).eqNullSafe(F.col(gone_id)) & (F.xxhash64(text) == F.col(gone_key)), "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of the benchmark, and in which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
