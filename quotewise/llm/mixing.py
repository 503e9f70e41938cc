"""Mix sources to target weights, in equal-token blocks apportioned by highest quotients.

Each source gets a word target from its weight. The targets are apportioned in
blocks of equal size by the Sainte-Laguë rule, first to sources and then to the
shards of a source, so every shard holds an integer quota. A shard lays its
documents end to end in a seeded order and takes its quota of blocks from the
start, beginning again at most `max_repeats` times.

Only built-in functions are used. One pass over the texts sums sizes per source
and hash cell; everything about quotas happens on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.operators.joins import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 100
# Hash cells a source is summed in; shards are unions of cells.
CELLS = 4096
DOCUMENTS_PER_SHARD = 2000
SEED = 42
NOT_SPACE = r"[^\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, votes: str, seats: str, by: Sequence[str] = ()) -> DataFrame:
    """Give each group's `seats` to its parties by the highest quotients votes/(2k+1).

    Column `seats` holds the group's total in every row of the group (`by`), and
    `quota` is added. Seats whose quotient is surely among the highest are
    counted by one rounding; only the last few, fewer than the parties, are
    ranked. Ties go to the party first in `party` order. Parties without votes
    get nothing, and a group without votes gives out no seat.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    v, total, n = F.col(votes).cast("double"), F.col("_total"), F.col("_n")
    sure = F.when((total > 0) & (F.col(seats) > n / 2), F.floor(v * (F.col(seats) - n / 2) / total + 0.5)).otherwise(0)
    offered = F.when(total > 0, F.floor(v * n / total) + 1).otherwise(0)
    ranked = (
        parties.withColumn("_total", F.sum(F.col(votes).cast("double")).over(group))
        .withColumn("_n", F.count(F.lit(1)).over(group))
        .withColumn("_sure", sure)
        .withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
        .withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), offered.cast("long"))))
        .withColumn("_quotient", v / (2 * (F.col("_sure") + F.col("_k")) + 1))
    )
    order = group.orderBy(F.desc("_quotient"), "party", "_k")
    won = (F.row_number().over(order) <= F.col("_left")) & (v > 0)
    return (
        ranked.withColumn("_won", won.cast("long"))
        .groupBy(*parties.columns)
        .agg((F.first("_sure") + F.sum("_won")).cast("long").alias("quota"))
    )


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Add each source's word `target` to one row per source with its `source_size`.

    Weights repeat over the sources in code-point order, NULL last. The targets
    share `share` times all words by weight; none exceeds `max_repeats` times
    its source, and what is cut goes to the others by weight. With sources in
    order of limit per weight, the level per unit of weight rises up to the
    first source that stays below its limit, so the highest level is the
    final one.
    """
    one = Window.partitionBy(F.lit(0))
    place = F.row_number().over(one.orderBy(F.col("source").isNull(), "source")) - 1
    before = one.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rest = share * F.sum("source_size").over(one) - F.coalesce(F.sum("_limit").over(before), F.lit(0))
    rest_weight = F.sum("_weight").over(one) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    return (
        totals.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
        .withColumn("_limit", F.col("source_size").cast("double") * max_repeats)
        .withColumn("_level", rest / rest_weight)
        .withColumn("target", F.least("_limit", F.max("_level").over(one) * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of `docs`: the struct `document` of the `carry`
    columns, `size`, `source_size`, `target` (of its source) and `taken`, the
    words taken with repeats counted. `taken // size` whole copies are in the
    mix, then the first `taken % size` words once more.

    A NULL text has size 0 and is never taken; NULL is a source of its own;
    repeated rows count as documents of their own; an empty table gives an empty
    result. The same rows and seed give the same mix in any partitioning.
    """
    mark = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(
        F.struct(*carry).alias("document"),
        "source",
        word_count(F.col("text")).alias("size"),
        mark.alias("mark"),
        F.pmod(mark, F.lit(CELLS)).alias("cell"),
    )
    cells, _ = materialize(
        spark,
        rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"), F.count(F.lit(1)).alias("n_docs")),
        "mix-cells",
    )
    totals = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"), F.sum("n_docs").alias("n_docs"))
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)
    sources = apportion(
        source_targets(totals, weights, share, max_repeats).withColumn("blocks", blocks).withColumn("party", F.struct("source")),
        "target",
        "blocks",
    )
    wanted = F.ceil(F.log2(F.col("n_docs") / DOCUMENTS_PER_SHARD))
    sources = sources.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.col("quota").alias("source_quota"),
        F.pow(F.lit(2), F.greatest(F.lit(0), F.least(wanted, F.lit(CELLS.bit_length() - 1)))).cast("long").alias("shards"),
    )
    placed = cells.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("party", F.pmod("cell", "shards"))
    shard = ["source", "party"]
    quotas = apportion(
        placed.groupBy(*shard, "source_quota").agg(F.sum("cell_size").alias("shard_size")), "shard_size", "source_quota", ["source"]
    ).select(F.col("source").alias("in_source"), F.col("party").alias("in_party"), "shard_size", "quota")
    plan, _ = materialize(
        spark,
        placed.join(quotas, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("party") == F.col("in_party"))).select(
            F.col("source").alias("of"), F.col("cell").alias("in_cell"), "party", "source_size", "target", "shard_size", "quota"
        ),
        "mix-quotas",
    )
    line = Window.partitionBy("source", "party").orderBy("mark", "document.doc_id", "size")
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    passes = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    start = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    more = F.least(F.greatest(words - passes * F.col("shard_size") - start, F.lit(0)), F.col("size"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in_cell"))).select(
        "document", "size", "source_size", "target", (passes * F.col("size") + more).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mix itself: `docs` with rows repeated, cut or left out as `mix_sources` says."""
    mixed = mix_sources(spark, docs, carry=docs.columns, **options).filter("taken > 0")
    words = F.split("document.text", rf"(?<={NOT_SPACE})(?=[\x20\x09-\x0D])")
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    kept = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    text = F.when(kept == F.col("size"), F.col("document.text")).otherwise(F.array_join(F.slice(words, 1, kept.cast("int")), ""))
    return mixed.withColumn("copy", F.explode(copies)).select(
        *[text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns]
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Size, source target and words taken of every document of the corpus."""
    mixed = mix_sources(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")
