"""Mixing sources to target weights by iterative proportional fitting.

Token counts are summed per cell, a combination of values such as source, language and topic. Raking scales
the cells to the target share of each margin in turn until all margins fit. A cell's scale over its
tokens, times what a token budget allows, gives how often its documents are drawn: below 1 it is a
probability, above 1 they are to be repeated. So a rare cell is repeated and does not thin the others.

Everything is DataFrame work. Documents are read twice, once to count and once to draw; raking touches cells
only. Draws depend on a hash of the document, so a recomputed task draws the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.batches import free_name
from starweave.session import checkpoint_root

#: Without given targets, a value with share s of the tokens is to get a share in proportion to s ** TEMPER.
TEMPER = 0.9
#: Tokens of an evened-out mixture, as a multiple of those present.
BUDGET = 1.0
TOLERANCE = 1e-3
MISSING = "(none)"


def word_count(text: Column) -> Column:
    """Words between single spaces and line breaks, as a cheap measure of tokens; 0 for NULL and empty text."""
    plain = F.trim(F.translate(text, "\n\t\r", "   "))
    return F.when(F.length(plain) > 0, F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1).otherwise(0).cast("long")


def surface_topic(text: Column) -> Column:
    """A coarse topic told from the surface of a text: legal notices, tables, records or prose."""
    return (F.when(text.contains("rights reserved") | text.contains("icense"), "notices").when(text.contains(" | "), "tables")
            .when(text.contains("@") | text.contains(" = "), "records").otherwise("prose"))


def tempered_targets(cells: DataFrame, margins: Sequence[str], temper: float = TEMPER) -> DataFrame:
    """``(margin, value, share)``: the present share of each value, evened out by ``temper`` (1 keeps it)."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("margin"), F.col(m).alias("value")) for m in margins])).alias("v")
    present = cells.select(values, "tokens").groupBy("v.margin", "v.value").agg(F.pow(F.sum("tokens"), temper).alias("weight"))
    whole = present.groupBy("margin").agg(F.sum("weight").alias("whole"))
    return present.join(whole, "margin").select("margin", "value", (F.col("weight") / F.col("whole")).alias("share"))


def rake(cells: DataFrame, margins: Sequence[str], targets: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` with ``weight``: tokens scaled so that every margin has its target shares.

    Sweeps end when no margin is off by more than ``tolerance``, or when a sweep no longer brings the margins
    closer, as happens where targets contradict each other. Values without a target get weight 0.
    """
    checkpoint_root(cells.sparkSession)
    raked = cells.withColumn("weight", F.col("tokens").cast("double"))
    targets = targets.checkpoint()
    before = None
    while True:
        off = []
        for margin in margins:
            target = targets.where(F.col("margin") == margin).select(F.col("value").alias(margin), "share")
            whole = raked.groupBy(margin).agg(F.sum("weight").alias("present"))
            all_ = whole.agg(F.sum("present").alias("all"))
            factor = (whole.join(target, margin, "left").join(F.broadcast(all_))
                      .select(margin, F.when(F.col("present") > 0, F.coalesce("share", F.lit(0.0)) * F.col("all") / F.col("present")).otherwise(0.0).alias("factor"),
                              F.abs(F.col("present") / F.col("all") - F.coalesce("share", F.lit(0.0))).alias(f"off_{margin}")))
            # each margin reads its input three times, so without a checkpoint the plan would triple with every margin
            raked = (raked.drop(f"off_{margin}").join(factor, margin).withColumn("weight", F.col("weight") * F.col("factor"))
                     .drop("factor").checkpoint())
            off.append(F.max(f"off_{margin}"))
        now = raked.agg(F.greatest(F.lit(0.0), *off)).first()[0]
        if now <= tolerance or before is not None and now > 0.99 * before:
            return raked.select(*cells.columns, "weight")
        before = now


def mix_sources(docs: DataFrame, margins: dict[str, Column], tokens: Column, text: str = "text", id: str = "doc_id",
                targets: DataFrame | None = None, seed: int = 0, budget: float | None = None) -> DataFrame:
    """The drawn rows of ``docs``, with ``n_tokens`` and ``probability``.

    ``margins`` names the columns to rake, each with its expression; NULL is a value of its own, ``(none)``.
    ``targets`` holds ``(margin, value, share)``; without it ``tempered_targets`` applies.

    ``budget`` is the number of tokens to draw, as a multiple of those present. Documents of cells that are too
    short for it are to be repeated: whole copies, and one more by chance for the rest. They stay one row each, and a
    column ``copies`` says how often the mixture holds them. ``probability`` is the chance to be drawn at all.
    Without a budget nothing is repeated: the cell that lacks most tokens is kept whole and all others are
    thinned to match, however small it is.

    Equal rows are drawn together. Rows without tokens are drawn as their cell is, and a cell without any token
    is kept. A clashing column name gets a trailing underscore.
    """
    names = [free_name(docs, f"margin_{m}") for m in margins]
    n_tokens, probability = free_name(docs, "n_tokens"), free_name(docs, "probability")
    marked = docs.select("*", *[F.coalesce(c.cast("string"), F.lit(MISSING)).alias(n) for n, c in zip(names, margins.values(), strict=True)], tokens.alias(n_tokens))
    cells = marked.groupBy(*[F.col(n).alias(m) for n, m in zip(names, margins, strict=True)]).agg(F.sum(n_tokens).alias("tokens"))
    checkpoint_root(docs.sparkSession)
    cells = cells.checkpoint()
    raked = rake(cells, list(margins), tempered_targets(cells, list(margins)) if targets is None else targets)
    ratio = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens"))
    scale = 1 / F.max(ratio) if budget is None else budget * F.sum("tokens") / F.sum("weight")
    expected, copies = free_name(docs, "expected_copies"), free_name(docs, "copies")
    drawn = raked.join(F.broadcast(raked.agg(scale.alias("scale")))).select(
        *[F.col(m).alias(n) for n, m in zip(names, margins, strict=True)], F.coalesce(ratio * F.col("scale"), F.lit(1.0)).alias(expected))
    draw = F.pmod(F.xxhash64(docs[id], docs[text], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    repeats = [] if budget is None else [F.ceil(F.col(expected) - draw).alias(copies)]
    return marked.join(drawn, names).where(draw < F.col(expected)).select(
        *[marked[c] for c in docs.columns], n_tokens, F.least(expected, F.lit(1.0)).alias(probability), *repeats)


def mix_documents(docs: DataFrame) -> DataFrame:
    """Draw as many tokens as there are, with sources, languages and topics closer to even shares of them."""
    return mix_sources(docs, {"source": docs["source"], "lang": docs["lang"], "topic": surface_topic(docs["text"])}, word_count(docs["text"]), budget=BUDGET)


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn for an evened-out mixture, with their tokens, probability and number of copies."""
    return mix_documents(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "source", "lang", "n_tokens", "probability", "copies")
