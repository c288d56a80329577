"""Word-count jobs over the book-review lines and the review comments.

Normalise (ASCII letters, digits and spaces only, lower case, trimmed), split on
the single space, drop empty tokens and count.  The count is a hash aggregate
with a map-side combine, so a very frequent word ("the") is pre-summed in
every task before the shuffle and never piles up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import VALID_SCORES
from tessera.functions.text import line_breaks_to_spaces, normalize_text, normalized_tokens
from tessera.operators.cleaning import spread
from tessera.operators.ordering import top_k_per_group
from tessera.session import output_path
from tessera.sources.sinks import write_sorted_csv
from tessera.sources.tables import read_table


def count_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """Frequency table ``(word, count)`` of normalised words in a text column.

    An input with fewer partitions than cores is spread first (see ``spread``).
    """
    return (normalized_tokens(spread(lines.select(col)), col, "word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Full frequency table of normalised words over all book-review lines."""
    return count_words(read_table(spark, root, "review_lines"))


WORD_COUNTS_SQL = """
WITH t AS (
  SELECT unnest(string_split(trim(lower(regexp_replace(value, '[^A-Za-z0-9 ]', '', 'g'))), ' ')) AS word
  FROM review_lines)
SELECT word, count(*)::BIGINT AS count FROM t WHERE word <> '' GROUP BY word
"""


def rank_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, ties to the smaller word in byte order."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def top_words(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 100) -> DataFrame:
    """Rank the k most frequent words and publish them as one ordered CSV file with a header.

    The top k is taken per task and merged (no full sort of the vocabulary);
    the CSV replaces any earlier output at ``out_dir``.  Returns the published
    rows, read back from the file.
    """
    path = out_dir or output_path(spark, "top_words")
    ranked = rank_words(word_counts(spark, root), k)
    write_sorted_csv(ranked, path, [F.col("count").desc(), F.col("word").asc()], n=k)
    return spark.read.schema("word string, count long").option("header", True).csv(path)


TOP_WORDS_SQL = f"""
SELECT word, count FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word ASC LIMIT 100
"""


def word_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: lines read, lines blank after normalisation, tokens and distinct words.

    Both halves are one-row aggregates; they are stacked and summed instead of
    joined, so the plan has no join at all.
    """
    lines = read_table(spark, root, "review_lines")
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(normalize_text("value") == "", 1)).alias("blank_lines"),
        F.lit(0).cast("long").alias("tokens"),
        F.lit(0).cast("long").alias("distinct_words"),
    )
    word_stats = count_words(lines).agg(
        F.lit(0).cast("long").alias("lines"),
        F.lit(0).cast("long").alias("blank_lines"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )
    both = line_stats.unionByName(word_stats)
    return both.agg(*[F.sum(c).cast("long").alias(c) for c in ("lines", "blank_lines", "tokens", "distinct_words")])


WORD_COUNT_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM review_lines)::BIGINT AS lines,
       (SELECT count(*) FROM review_lines
         WHERE trim(lower(regexp_replace(value, '[^A-Za-z0-9 ]', '', 'g'))) = '')::BIGINT AS blank_lines,
       (SELECT coalesce(sum(count), 0) FROM ({WORD_COUNTS_SQL}))::BIGINT AS tokens,
       (SELECT count(*) FROM ({WORD_COUNTS_SQL}))::BIGINT AS distinct_words
"""


def line_length_classes(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines and characters per length class: empty, short (1-80), medium (81-1000), long (>1000).

    Lengths count Unicode code points; nothing is trimmed.
    """
    n = F.length(F.col(col))
    cls = (F.when(n == 0, "empty").when(n <= 80, "short").when(n <= 1000, "medium").otherwise("long"))
    return (lines.select(cls.alias("length_class"), n.alias("_n"))
            .groupBy("length_class")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("_n").cast("long")).alias("chars")))


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the review lines as raw text lines and count lines and characters per length class."""
    return line_length_classes(read_table(spark, root, "review_lines"))


SCAN_TEXT_LINES_SQL = """
SELECT CASE WHEN length(value) = 0 THEN 'empty' WHEN length(value) <= 80 THEN 'short'
            WHEN length(value) <= 1000 THEN 'medium' ELSE 'long' END AS length_class,
       count(*)::BIGINT AS lines, sum(length(value))::BIGINT AS chars
FROM review_lines GROUP BY 1
"""


def comment_top_words_by_score(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent normalised words of written review comments, per valid score.

    Each review counts once: the review table holds no repeated rows, so it is
    read as is, without a de-duplication shuffle of the comment texts.  Line
    breaks separate words.  The per-score top k is salted by word so one
    popular score never lands its whole vocabulary in a single task.
    """
    reviews = (read_table(spark, root, "order_reviews")
               .select("survey_score", "survey_review_content")
               .where(F.col("survey_score").isin(*VALID_SCORES) & F.col("survey_review_content").isNotNull()))
    text = reviews.select(F.col("survey_score").cast("int").alias("score"),
                          line_breaks_to_spaces("survey_review_content").alias("content"))
    counts = (normalized_tokens(text, "content", "word", "score")
              .groupBy("score", "word").agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k_per_group(counts, ["score"], [F.col("count").desc(), F.col("word").asc()], k, salt_on="word")
    return ranked.select("score", "word", "count", "rank")


COMMENT_TOP_WORDS_BY_SCORE_SQL = """
WITH r AS (
  SELECT DISTINCT review_id, order_id, survey_score, survey_review_content FROM order_reviews
  WHERE survey_score IN ('0','1','2','3','4','5') AND survey_review_content IS NOT NULL),
t AS (
  SELECT CAST(survey_score AS INTEGER) AS score,
         unnest(string_split(trim(lower(regexp_replace(regexp_replace(survey_review_content, '[\\r\\n]', ' ', 'g'),
                '[^A-Za-z0-9 ]', '', 'g'))), ' ')) AS word
  FROM r),
c AS (SELECT score, word, count(*)::BIGINT AS count FROM t WHERE word <> '' GROUP BY score, word),
k AS (SELECT *, row_number() OVER (PARTITION BY score ORDER BY count DESC, word ASC)::INTEGER AS rank FROM c)
SELECT score, word, count, rank FROM k WHERE rank <= 20
"""
