"""Mix sources to target weights by temperature, and pick the documents that realise them.

A source with share p of all tokens gets a weight in proportion to p**a. At
a = 1 the mix is that of the corpus, at 0 all sources weigh the same. Bisection
finds the smallest exponent that repeats no source more often than allowed, or
the one at which the mix has a wanted entropy.

Each source then gets its weight of the token budget. Its documents are dealt to
blocks by a hash; the order of the blocks, and of the documents in each, is a
permutation that any run repeats. Whole passes over it come first, and the rest of
the budget ends inside one block. Only block totals are summed up in one place per
source, at most ``MOST_BLOCKS`` of them, so a source with most of all rows is no burden.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import Scratch
from tessera.llm.spans import bind
from tessera.operators.joins import join_hot

MOST_REPEATS = 4.0
MOST_BLOCKS = 4096
BLOCK_DOCUMENTS = 64
HALVINGS = 40
SEED = 17


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes, rounded up; none for a null or empty text."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def _tempered(shares: Column, exponent: Column) -> Column:
    """Weights of an array of shares at an exponent."""
    return _shared_out(F.transform(shares, lambda share: F.pow(share, exponent)))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def _shared_out(numbers: Column) -> Column:
    """Each number's part of their sum, which is computed once."""
    return bind(numbers, lambda all_: bind(_sum(all_), lambda total: F.transform(all_, lambda number: number / total)))


def repeats_at_most(limit: float, budget_share: float) -> Callable[[Column, Column], Column]:
    """Whether no source is read more than ``limit`` times for a budget of so many times the corpus."""
    return lambda shares, weights: F.array_max(F.zip_with(weights, shares, lambda w, p: budget_share * w / p)) <= limit


def entropy_at_most(target: float) -> Callable[[Column, Column], Column]:
    """Whether the weights have at most this entropy in nats."""
    return lambda shares, weights: F.aggregate(weights, F.lit(0.0), lambda sum_, w: sum_ - w * F.ln(w)) <= target


def find_exponent(shares: Column, goal: Callable[[Column, Column], Column]) -> Column:
    """The smallest exponent from 0 to 1 that meets the goal, which higher exponents must meet too; else 1."""
    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        return bind(bind(_tempered(shares, middle), lambda weights: goal(shares, weights)), lambda met: F.struct(
            F.when(met, bounds["low"]).otherwise(middle).alias("low"), F.when(met, middle).otherwise(bounds["high"]).alias("high")))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), halve)["high"]
    return F.when(goal(shares, _tempered(shares, F.lit(0.0))), F.lit(0.0)).otherwise(found)


def mix_sources(docs: DataFrame, budget_share: float = 1.0, most_repeats: float = MOST_REPEATS, entropy: float | None = None) -> DataFrame:
    """Say how often each document belongs in the mix.

    Needs doc_id, text and source, ignores other columns. The budget is
    ``budget_share`` times the tokens of all documents; ``entropy`` replaces the limit
    on repeats as the goal. Returns one row per input row: doc_id, source, tokens, weight of
    its source and copies, which is 0 for what the budget leaves out. A null
    source is a source like any other; a document without tokens gets 0 copies.
    """
    keep = Scratch(docs.sparkSession, "mixing").keep
    rows = keep(docs.select("doc_id", F.col("source").cast("string").alias("source"), estimated_tokens(F.col("text").cast("string")).alias("tokens"),
                            F.coalesce("source", F.lit("")).alias("_source")), "documents")
    sources = rows.where("tokens > 0").groupBy("_source").agg(F.sum("tokens").alias("_total"), F.count(F.lit(1)).alias("_n"))
    goal = entropy_at_most(entropy) if entropy is not None else repeats_at_most(most_repeats, budget_share)
    # One number per source.
    mix = (sources.agg(F.collect_list(F.col("_total").cast("double")).alias("totals")).select("totals", _shared_out(F.col("totals")).alias("shares"))
           .select("totals", "shares", find_exponent(F.col("shares"), goal).alias("exponent"))
           .select("exponent", _sum(F.col("totals")).alias("tokens"),
                   F.aggregate("shares", F.lit(0.0), lambda a, share: a + F.pow(share, F.col("exponent"))).alias("scale")).first())
    if not mix["tokens"]:
        return rows.select("doc_id", "source", "tokens", F.lit(0.0).alias("weight"), F.lit(0).cast("long").alias("copies"))

    wanted = F.col("weight") * (mix["tokens"] * budget_share)
    sources = (sources.withColumn("weight", F.pow(F.col("_total") / mix["tokens"], F.lit(mix["exponent"])) / mix["scale"])
               .withColumn("_passes", F.floor(wanted / F.col("_total") + 1e-9)).withColumn("_rest", wanted - F.col("_passes") * F.col("_total"))
               .withColumn("_blocks", F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCKS), F.col("_n") / BLOCK_DOCUMENTS)).cast("int")))
    dealt = join_hot(rows, sources, ["_source"], "_n", F.xxhash64("doc_id", F.lit(SEED + 2)), "left").withColumn("_block", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.coalesce("_blocks", F.lit(1))))
    before = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (dealt.groupBy("_source", "_block").agg(F.sum("tokens").alias("_tokens"))
              .select("_source", "_block", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before")))
    inside = (Window.partitionBy("_source", "_block").orderBy(F.xxhash64("doc_id", F.lit(SEED + 1)), "doc_id", "tokens")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.when(F.col("_before") + F.sum("tokens").over(inside) <= F.col("_rest"), 1).otherwise(0)
    copies = F.when(F.col("tokens") > 0, F.col("_passes") + last).otherwise(0).cast("long")
    return dealt.join(blocks, ["_source", "_block"]).select(
        "doc_id", "source", "tokens", F.coalesce("weight", F.lit(0.0)).alias("weight"), copies.alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A mix of the whole ``documents`` table, as large as the table, in which no source is read more than four times."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
