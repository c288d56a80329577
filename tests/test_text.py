from conftest import assert_same_rows, duck

from tessera.plans import text


def test_word_counts_match_sql(spark, sf001):
    assert_same_rows(text.word_counts(spark, sf001), duck(sf001, text.WORD_COUNTS_SQL))


def test_top_words_written_and_ranked(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    df = text.top_words(spark, sf001, out_dir=out)
    assert_same_rows(df, duck(sf001, text.TOP_WORDS_SQL))
    # The file holds the rows in rank order with a header.
    import glob
    parts = glob.glob(out + "/part-*.csv")
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "word,count"
    counts = [int(x.split(",")[1]) for x in lines[1:]]
    assert counts == sorted(counts, reverse=True)


def test_summary_and_line_classes(spark, sf001):
    assert_same_rows(text.word_count_summary(spark, sf001), duck(sf001, text.WORD_COUNT_SUMMARY_SQL))
    assert_same_rows(text.scan_text_lines(spark, sf001), duck(sf001, text.SCAN_TEXT_LINES_SQL))


def test_comment_words_by_score(spark, sf001):
    assert_same_rows(text.comment_top_words_by_score(spark, sf001),
                     duck(sf001, text.COMMENT_TOP_WORDS_BY_SCORE_SQL))


def test_normalisation_edge_cases(spark):
    from pyspark.sql import functions as F
    from tessera.functions.text import normalize_text
    rows = [("Don't  stop\tNOW!",), ("",), ("   ",), ("café ÉTÉ",), ("...",)]
    df = spark.createDataFrame(rows, "value string")
    got = [r[0] for r in df.select(normalize_text("value")).collect()]
    assert got == ["dont  stopnow", "", "", "caf t", ""]
    counts = dict(text.count_words(df).collect())
    assert counts == {"dont": 1, "stopnow": 1, "caf": 1, "t": 1}


def test_ascii_fast_path_equals_regex(spark):
    from pyspark.sql import functions as F
    from tessera.functions.text import NON_WORD_CHARS, strip_non_word
    # Made-up lines mixing ASCII punctuation, controls, accents, emoji and the Kelvin sign.
    rows = [("plain ascii, with: punct! (and) [brackets] {x} ~^`|\\\\",), ("tab\there\x01\x7f",),
            ("café ÉTÉ 😀 K",), ("",), (None,), ("  spaced  out  ",)]
    df = spark.createDataFrame(rows, "value string")
    got = df.select(strip_non_word("value").alias("a"),
                    F.regexp_replace("value", NON_WORD_CHARS, "").alias("b")).collect()
    assert all(r.a == r.b for r in got)
