"""A corpus resampled to target shares of sources, languages and topics.

Documents are counted in cells, one for each source, language and topic that
occur together.  Each source, language and topic has a wanted number of tokens
and a factor.  Factors are fitted in turn, again and again, until the groups
hold what is wanted; the product of a cell's three factors is the rate at which
its documents are kept, and a seeded hash decides on each document.

No document is repeated, so a group with fewer tokens than wanted is kept as it
is.  It does not lower the others: how much of a large group stays depends on
its own size, however many rare groups the corpus has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.llm.components import stored

MARGINS = ("source", "lang", "topic")
#: Rounds of fitting; each round scales to all three margins in turn.
FITTING_ROUNDS = 12
#: Targets follow token counts to this power: under 1, small groups gain.
FLATTENING = 0.9


def text_topic(text: Column) -> Column:
    """A coarse topic by the marks that the text carries.

    ``table`` for rows of cells, ``code`` for assignments and quoted keys,
    ``symbols`` for runs of signs, ``legal`` for licence terms, else ``prose``.
    """
    return (F.when(text.isNull() | (text == ""), "empty")
            .when(text.contains(" | "), "table")
            .when(text.contains("$$$") | text.contains("###"), "symbols")
            .when(text.contains("icensed under") | text.contains("icense"), "legal")
            .when(text.contains(" = \"") | text.contains("password="), "code")
            .otherwise("prose"))


def fitted_cells(cells: DataFrame, targets: dict[str, DataFrame] | None = None,
                 flattening: float = FLATTENING, rounds: int = FITTING_ROUNDS) -> DataFrame:
    """Add ``rate``, from 0 to 1, and ``fitted``, the tokens that it leaves of the cell.

    ``cells`` holds source, lang, topic and tokens, one row for each
    combination.  ``targets`` may give a DataFrame (value, share) for a margin;
    values that it does not name get share 0.  Given shares are met exactly
    where the cells allow it, so the total is what the scarcest of their groups
    can fill.  In other margins no group exceeds a share proportional to
    tokens ** flattening, and groups that have less stay whole.
    """
    # Cells are a summary with one row a combination: they are fitted in one
    # partition, where the windows of all rounds need no further shuffle.
    fit = cells.repartition(1)
    targets = targets or {}
    everything = Window.partitionBy()
    total = F.sum("tokens").over(everything).cast("double")
    for margin in MARGINS:
        given = targets.get(margin)
        own = Window.partitionBy(margin)
        size = F.sum("tokens").over(own)
        if given is None:
            wish = F.pow(size, F.lit(flattening))
        else:
            named = given.select(F.col("value").alias("__value"), F.col("share").cast("double").alias("__wish"))
            fit = fit.join(F.broadcast(named), F.col(margin).eqNullSafe(F.col("__value")), "left").drop("__value")
            wish = F.coalesce("__wish", F.lit(0.0))
        # each group's wish is split over its cells so that a plain sum adds it up once
        fit = fit.withColumn("__part", F.when(size > 0, wish / F.count(F.lit(1)).over(own)).otherwise(F.lit(0.0))).drop("__wish")
        share = F.try_divide(F.sum("__part").over(own), F.sum("__part").over(everything))
        fit = fit.withColumns({f"__share_{margin}": F.coalesce(share, F.lit(0.0)), f"__factor_{margin}": F.lit(1.0)}).drop("__part")
        if given is not None:
            fillable = F.when(F.col(f"__share_{margin}") > 0, size / F.col(f"__share_{margin}"))
            fit = fit.withColumn("__fillable", fillable)
            total = F.least(total, F.min("__fillable").over(everything))
            fit = fit.withColumn("__total", total).drop("__fillable")
            total = F.col("__total")
    fit = fit.withColumn("__total", total)

    product = reduce(lambda a, b: a * b, (F.col(f"__factor_{m}") for m in MARGINS))
    for margin in sorted(MARGINS, key=lambda m: m in targets) * rounds:  # given shares have the last word
        own, factor = Window.partitionBy(margin), F.col(f"__factor_{margin}")
        others = reduce(lambda a, b: a * b, (F.col(f"__factor_{m}") for m in MARGINS if m != margin))
        whole = product > 1  # cells that can give no more; the group's other cells share the rest
        left = F.col("__total") * F.col(f"__share_{margin}") - F.sum(F.when(whole, F.col("tokens")).otherwise(F.lit(0))).over(own)
        scalable = F.sum(F.when(whole, F.lit(0.0)).otherwise(F.col("tokens") * others)).over(own)
        fitting = F.coalesce(F.try_divide(F.greatest(left, F.lit(0.0)), scalable), factor)
        fit = fit.withColumn(f"__factor_{margin}", fitting if margin in targets else F.least(fitting, F.lit(1.0)))
    rate = F.when(F.col("tokens") > 0, F.least(product, F.lit(1.0))).otherwise(F.lit(0.0))
    return fit.withColumn("rate", rate).select(*MARGINS, "tokens", (F.col("tokens") * F.col("rate")).alias("fitted"), "rate")


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, topic: Column | None = None,
        seed: int = 29, flattening: float = FLATTENING) -> DataFrame:
    """Add ``topic``, ``n_tokens``, ``keep_rate`` and ``kept`` to the documents.

    Tokens are words separated by white space.  A NULL source or language is a
    group of its own.  The decision depends on seed, id and text alone, so
    repeated rows share it.  Documents without words have rate 0 where their
    cell holds no tokens.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    names = ("topic", "n_tokens", "keep_rate", "kept")
    marked = docs.drop(*names).withColumns({"topic": text_topic(F.col("text")) if topic is None else topic, "n_tokens": words})
    cells = marked.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens"))
    rates = fitted_cells(cells, targets, flattening).select(*(F.col(m).alias(f"__{m}") for m in MARGINS), F.col("rate").alias("keep_rate"))
    rates = stored(rates, "mixture")  # once written its size is known, and small rates spare the texts a shuffle
    same = reduce(lambda a, b: a & b, (F.col(m).eqNullSafe(F.col(f"__{m}")) for m in MARGINS))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(2.0 ** 53)
    return (marked.join(rates, same, "left").drop(*(f"__{m}" for m in MARGINS))
            .withColumn("kept", draw < F.col("keep_rate")))


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its keep rate and whether the mixture keeps it."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "keep_rate", "kept")
