"""Quality rules on the distribution of characters and common words, in DataFrame functions only.

Plain rules come first: a document fails with fewer than ``MIN_WORDS`` words, or
if over half of them lie in three-word windows that occur more than once. The
others are compared with their language: the shares of character classes and of
the language's most common words against the language's mean, by Jensen-Shannon
distance. The word shares only count from ``MIN_WORDS_FOR_SHARES`` words on,
because short texts hold too few common words to judge.

The references are means over all documents of a language that pass the plain
rules. NULL texts have no words and fail. An unknown or missing language is a
language of its own and is measured with the English words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.llm._tables import read
from tickscope.session import checkpoint_root

MIN_WORDS = 50
MIN_WORDS_FOR_SHARES = 100
MAX_CLASS_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.27
BLANK = r"[\x20\x09-\x0D]"
# The ten most common words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "del", "se", "las"],
}
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "punctuation": r"\p{P}", "symbol": r"\p{S}"}


def _places_seen_again() -> Column:
    """From ``ordered`` (window hash, place), the places whose window occurs more than once."""
    same = lambda x, i: F.coalesce(x["gram"] == F.get("ordered", i)["gram"], F.lit(False))
    again = F.transform("ordered", lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["at"]))
    return F.sort_array(F.array_compact(again))


def text_measures(documents: DataFrame) -> DataFrame:
    """One narrow row per document: word, line and symbol counts and the two histograms."""
    rows = documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", BLANK + "+"), ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    grams = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("grams", F.slice(grams, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    marked = F.transform("grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), F.sort_array(marked)))
    rows = rows.withColumn("again", F.coalesce(_places_seen_again(), F.array().cast("array<int>")))
    covered = F.transform("again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - at, F.lit(3))))
    lists = F.create_map(*[x for lang, words in COMMON_WORDS.items()
                           for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    known = sorted({word for words in COMMON_WORDS.values() for word in words})
    rows = rows.withColumn("common", F.filter(F.transform("words", F.lower), lambda word: word.isin(known)))
    rows = rows.withColumn("list", F.coalesce(F.try_element_at(lists, F.coalesce("lang", F.lit(""))), lists["en"]))
    return rows.select(
        "doc_id", "lang", "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
        F.length("text").alias("n_chars"),
        F.array(*[F.regexp_count("text", F.lit(p)) for p in CHARACTER_CLASSES.values()]).alias("classes"),
        F.transform("list", lambda word: F.size(F.filter("common", lambda other: other == word))).alias("counts"))


def _shares(counts: Column, total: Column) -> Column:
    """Shares of ``total``, with what the counts leave as the last one."""
    rest = total - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, between 0 and 1) of two arrays of shares."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda x, y: x + y), F.lit(0.0)))


def judge(documents: DataFrame) -> DataFrame:
    """Measures, distances from the language and verdict (``kept``) of every row."""
    checkpoint_root(documents.sparkSession)
    measures = text_measures(documents).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "language": F.coalesce("lang", F.lit("")),
        "class_shares": _shares(F.col("classes"), F.col("n_chars")),
        "word_shares": _shares(F.col("counts"), F.col("n_words").cast("int")),
    }).drop("classes", "counts").checkpoint()
    mean = lambda column, size: F.array(*[F.avg(F.col(column)[i]) for i in range(size)])
    references = measures.where("NOT base_failed").groupBy("language").agg(
        mean("class_shares", len(CHARACTER_CLASSES) + 1).alias("usual_classes"),
        mean("word_shares", len(COMMON_WORDS["en"]) + 1).alias("usual_words"))
    judged = measures.join(references, "language", "left").withColumns({
        "class_distance": js_distance(F.col("class_shares"), F.col("usual_classes")),
        "word_distance": js_distance(F.col("word_shares"), F.col("usual_words"))})
    usual = (F.col("class_distance") <= MAX_CLASS_DISTANCE) & (
        (F.col("n_words") < MIN_WORDS_FOR_SHARES) | (F.col("word_distance") <= MAX_WORD_DISTANCE))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False)))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")
