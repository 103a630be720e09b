"""Word jobs over the documents table: rare words, the count of one suspect
word, the first line of each document, and distinct words per language.

Tokens come from ``functions.text.tokenize``: every single ASCII whitespace
character separates, leading and inner empty tokens stay, trailing ones go.
Documents are processed whole, whatever their length.

The traces never explode: a document is behind the rare-words tap when it
has at least one token, and behind the word-count tap when its token array
contains the word, so both traces are per-row filters of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import contains_token, count_token, first_line, has_token, tokenize
from ..operators.edit_distance import MOST_EDITS, close_texts
from ..operators.provenance import replay_trace
from ..operators.relational import first_k, salted_join, with_columns_once
from ..session import write_scratch
from ..sources.sinks import save_outputs
from ..sources.tables import read_table

RARE_MAX_LOG10 = 1.0  # a word is rare when log10(count) <= 1, i.e. at most ten occurrences
SUSPECT_WORD = "sentence"
WORD_COUNT_LIMIT = 10
DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch


def tokens() -> Column:
    """The token array of the ``text`` column."""
    return tokenize(F.col("text"))


def occurrences(documents: DataFrame) -> DataFrame:
    """Every token occurrence: doc_id, pos (0-based), word."""
    return documents.select("doc_id", F.posexplode(tokens()).alias("pos", "word"))


# --- rare words --------------------------------------------------------------

def rare_words_result(documents: DataFrame, max_log10: float = RARE_MAX_LOG10) -> DataFrame:
    """Words whose count over all documents satisfies log10(n) <= ``max_log10``."""
    counts = (documents.select(F.explode(tokens()).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return counts.where(F.log10(F.col("n").cast("double")) <= max_log10)


def corrections(documents: DataFrame, max_log10: float = RARE_MAX_LOG10, most_edits: int = MOST_EDITS) -> DataFrame:
    """For each rare word that looks like a misspelling, the common word it was probably meant to be.

    That is the common word at most ``most_edits`` and a quarter of the rare
    word's length away: the closest one, then the most frequent, then the first
    in text order.  Returns word, n, correction, distance and correction_n.
    """
    counts = write_scratch(documents.select(F.explode(tokens()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    is_rare = F.log10(F.col("n").cast("double")) <= max_log10
    common = counts.where(~is_rare).select(F.col("word").alias("correction"), F.col("n").alias("correction_n"))
    close = close_texts(counts.where(is_rare), "word", common, "correction",
                        lambda length: F.least(F.lit(most_edits), F.floor(length / 4).cast("int")), most_edits)
    best = F.min(F.struct("distance", (-F.col("correction_n")).alias("_order"), "correction", "correction_n")).alias("_best")
    return close.groupBy("word", "n").agg(best).select("word", "n", "_best.correction", "_best.distance", "_best.correction_n")


def rare_words_result_trace_rows(documents: DataFrame, max_log10: float = RARE_MAX_LOG10) -> DataFrame:
    """(word, doc_id): for every rare word, each document it occurs in, once.

    Most words are rare, so the common ones are taken out.  They are also the
    words that many documents hold: each is dealt over several partitions by
    document, so it fills no one task.
    """
    words = documents.select("doc_id", F.explode(F.array_distinct(tokens())).alias("word"))
    counts = documents.select(F.explode(tokens()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where(F.log10(F.col("n").cast("double")) > max_log10).select("word")
    return salted_join(words, common, "word", "doc_id", "left_anti").select("word", "doc_id")


def rare_words_trace_rows(documents: DataFrame) -> DataFrame:
    """The documents with at least one token, whole and each once."""
    return replay_trace(documents, has_token(F.col("text")))


# --- word count --------------------------------------------------------------

def word_count_result(documents: DataFrame, word: str | None = SUSPECT_WORD,
                      limit: int = WORD_COUNT_LIMIT) -> DataFrame:
    """Occurrences per matching token, the ``limit`` lowest tokens in binary order.

    With a word given, each document contributes how many of its tokens
    equal it, found by a substring test and an anchored pattern without
    splitting the text, and those counts are summed (a global partial sum,
    no explode and no shuffle of tokens); with ``word=None`` every token is
    counted.
    """
    if word is None:
        counts = (documents.select(F.explode(tokens()).alias("word"))
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
        return first_k(counts, limit, [F.col("word").asc()])
    total = (with_columns_once(documents, [], {"_c": count_token(F.col("text"), word)}).where(F.col("_c") > 0)
             .agg(F.sum("_c").alias("n")))
    return total.where(F.col("n").isNotNull()).select(F.lit(word).alias("word"), "n").limit(limit)


def word_count_tap_rows(documents: DataFrame, word: str | None = SUSPECT_WORD) -> DataFrame:
    """Occurrences of the word, or of all words; only documents that contain it are split."""
    if word is None:
        return occurrences(documents)
    return occurrences(documents.where(contains_token(F.col("text"), word))).where(F.col("word") == word)


def word_count_trace_rows(documents: DataFrame, word: str | None = SUSPECT_WORD) -> DataFrame:
    """The documents with at least one token equal to the word (or with any token), whole and each once."""
    return replay_trace(documents, has_token(F.col("text")) if word is None else contains_token(F.col("text"), word))


# --- first line and distinct words -------------------------------------------

def first_lines(documents: DataFrame) -> DataFrame:
    """doc_id and the text before the first LF of every document."""
    return documents.select("doc_id", first_line(F.col("text")).alias("line"))


def distinct_words(documents: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct tokens per language (null language is its own group).

    HyperLogLog++ sketches are merged per language, so the shuffle carries a
    few kilobytes per task whatever the vocabulary size.
    """
    return (documents.select("lang", F.explode(tokens()).alias("word"))
            .groupBy("lang").agg(F.approx_count_distinct("word", rsd).alias("n_words")))


# --- queries -----------------------------------------------------------------

def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def rare_words(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return rare_words_result(_docs(spark, data_dir), **params)


def rare_word_corrections(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return corrections(read_table(spark, data_dir, "documents"), **params)


def rare_words_result_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return rare_words_result_trace_rows(_docs(spark, data_dir), **params)


def rare_words_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    return occurrences(_docs(spark, data_dir))


def rare_words_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return rare_words_trace_rows(_docs(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return word_count_result(_docs(spark, data_dir), **params)


def word_count_tap(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return word_count_tap_rows(_docs(spark, data_dir), **params)


def word_count_trace(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return word_count_trace_rows(_docs(spark, data_dir), **params)


def first_line_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_lines(read_table(spark, data_dir, "documents"))


def distinct_words_approx(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return distinct_words(_docs(spark, data_dir), **params)


def save_rare_words(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    d = _docs(spark, data_dir)
    return save_outputs({"rare_words_tap": occurrences(d), "rare_words_trace": rare_words_trace_rows(d),
                         "rare_words": rare_words_result(d)}, out_dir)


def save_word_count(spark: SparkSession, data_dir: str, out_dir: str, word: str = SUSPECT_WORD) -> dict[str, str]:
    d = _docs(spark, data_dir)
    return save_outputs({"word_count_tap": word_count_tap_rows(d, word),
                         "word_count_trace": word_count_trace_rows(d, word),
                         "word_count": word_count_result(d, word)}, out_dir)


def save_first_line(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    d = read_table(spark, data_dir, "documents")
    return save_outputs({"first_line": first_lines(d), "first_line_trace": d}, out_dir)


# DuckDB: the same tokens (strip trailing ASCII whitespace, then split at each one).
_TOKENS_SQL = r"""
CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN [''] 
     WHEN regexp_replace(text, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END
"""
_OCC_SQL = f"""
SELECT doc_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT doc_id, {_TOKENS_SQL} AS t FROM documents)
"""
RARE_WORDS_SQL = f"SELECT word, count(*) AS n FROM ({_OCC_SQL}) GROUP BY word HAVING count(*) <= 10"
RARE_WORDS_TAP_SQL = _OCC_SQL
RARE_WORDS_TRACE_SQL = f"SELECT * FROM documents WHERE len({_TOKENS_SQL}) > 0"
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM ({_OCC_SQL}) WHERE word = 'sentence' GROUP BY word ORDER BY word LIMIT 10
"""
WORD_COUNT_TAP_SQL = f"SELECT * FROM ({_OCC_SQL}) WHERE word = 'sentence'"
WORD_COUNT_TRACE_SQL = f"SELECT * FROM documents WHERE list_contains({_TOKENS_SQL}, 'sentence')"
FIRST_LINE_SQL = r"SELECT doc_id, CASE WHEN strpos(text, chr(10)) > 0 THEN substr(text, 1, strpos(text, chr(10)) - 1) ELSE text END AS line FROM documents"
RARE_WORDS_RESULT_TRACE_SQL = f"""
SELECT DISTINCT o.word, o.doc_id FROM ({_OCC_SQL}) o JOIN ({RARE_WORDS_SQL}) r ON o.word = r.word
"""
