"""Mix document sources to target weights.

Documents fall at random into blocks of their source. A source's target says
how many of its blocks the mix draws, whole passes first. A splitting tree deals
these quotas out: each node halves its draws among its two children with an
exact multivariate hypergeometric sample, down to the output shards. Each shard
then takes its own disjoint run of every source's permuted blocks and orders
their documents at random. Only block counts travel through the tree, so it
costs the same whatever the documents hold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.tables import written

#: No source, and no document, is repeated more often than this.
MOST_COPIES = 3

WORD = r"[^\x20\x09-\x0D]+"

#: Deals the draws of one tree node: walks through all its draws, and each goes left with the chance that
#: exactly ``wanted`` of them do. Draws of one source are alike, so only their number on the left is kept.
_DEAL = """
aggregate(
  quotas,
  named_struct('wanted', total div 2, 'rest', total, 'left', cast(array() as array<bigint>)),
  (node, quota) -> aggregate(
    if(quota.draws = 0, cast(array() as array<bigint>), sequence(1L, quota.draws)),
    named_struct('wanted', node.wanted, 'rest', node.rest, 'left', 0L),
    (urn, i) -> if(
      pmod(xxhash64({seed}, shard, {level}, quota.source_no, i), 1L << 52) / double(1L << 52) * urn.rest < urn.wanted,
      named_struct('wanted', urn.wanted - 1, 'rest', urn.rest - 1, 'left', urn.left + 1),
      named_struct('wanted', urn.wanted, 'rest', urn.rest - 1, 'left', urn.left)
    ),
    urn -> named_struct('wanted', urn.wanted, 'rest', urn.rest, 'left', concat(node.left, array(urn.left)))
  ),
  node -> node.left
)
"""


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source from (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again. They
    share the sum of all sizes by weight; what exceeds three times a source's
    size goes to the others by weight. That is one common level per unit of
    weight, found by filling the sources up in the order in which they overflow.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full = F.col("source_size") * MOST_COPIES
    weighed = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.col("source_no") % 3 + 1
    )
    overflow = Window.orderBy(full / F.col("weight"), "source_no")
    before = overflow.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = weighed.withColumn("level", level).withColumn(
        "fits", F.when(F.col("level") * F.col("weight") <= full, F.col("level"))
    )
    fitting = F.when(F.col("fits").isNotNull(), F.struct(-full / F.col("weight"), -F.col("source_no"), "fits"))
    return levels.withColumn("common", F.max(fitting).over(everything)["fits"]).select(
        "source", "source_no", "source_size", F.least(full.cast("double"), F.col("common") * F.col("weight")).alias("target")
    )


def deal_draws(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split (source_no, draws) among ``2 ** levels`` shards: (shard, source_no, draws)."""
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "draws"))).alias("quotas"))
    nodes = nodes.select(F.lit(0).cast("long").alias("shard"), "quotas")
    total = "aggregate(quotas, 0L, (sum, quota) -> sum + quota.draws)"
    for level in range(levels):
        dealt = nodes.withColumn("total", F.expr(total)).withColumn("left", F.expr(_DEAL.format(seed=seed, level=level)))
        halves = """explode(array(
            named_struct('shard', shard * 2, 'quotas',
                zip_with(quotas, left, (q, x) -> named_struct('source_no', q.source_no, 'draws', x))),
            named_struct('shard', shard * 2 + 1, 'quotas',
                zip_with(quotas, left, (q, x) -> named_struct('source_no', q.source_no, 'draws', q.draws - x)))))"""
        nodes = dealt.select(F.expr(halves).alias("half")).select("half.*")
    return nodes.select("shard", F.inline("quotas"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = 1_000_000,
    shard_words: int = 16_000_000,
    seed: int = 1,
) -> DataFrame:
    """Say for every document how much of it the mix takes, and where it goes.

    Returns one row per document row: ``document`` (a struct of all its columns),
    ``size`` (its words), ``source_size`` and ``target`` (words of its source,
    had and wanted), ``taken`` (words the mix takes of it, repeats counted) and
    ``copies``, an array of (shard, words, position): sort the copies of a shard
    by position to get them in mixed order.

    The words taken of a source equal its target, rounded. At most one document
    of a source is taken in part. Runs with the same seed agree. Null texts have
    no words and are never taken; a null source is a source of its own. Rows
    equal in id and text are treated alike, which may miss the target by less
    than their number in words.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    ticket = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        F.col(source_col).cast("string").alias("source"),
        size.alias("size"),
        ticket.alias("ticket"),
    )
    sized = written(rows.groupBy("source", "ticket").agg(F.sum("size").alias("words"), F.count("*").alias("rows")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("words").alias("source_size")))
    wanted = F.round("target").cast("long")
    blocks_of = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("n_blocks", blocks_of).withColumn("passes", passes)
    targets = written(targets.withColumn("extra", wanted - F.col("passes") * F.col("source_size")), "targets")

    block = F.expr("pmod(ticket, n_blocks)")
    placed = sized.join(targets, sized.source.eqNullSafe(targets.source)).select(
        "source_no", block.alias("block"), "ticket", "words", "rows", "n_blocks", "passes", "extra"
    )
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    upto = permuted.rowsBetween(Window.unboundedPreceding, 0)
    blocks = placed.groupBy("source_no", "block", "passes", "extra").agg(F.sum("words").alias("words"))
    blocks = blocks.withColumn("rank", F.row_number().over(permuted) - 1)
    blocks = blocks.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    blocks = blocks.withColumn("part", F.greatest(F.lit(0), F.least("words", F.col("extra") - F.col("before"))))
    blocks = written(blocks.withColumn("draws", F.col("passes") + (F.col("part") > 0).cast("long")), "blocks")

    total = blocks.agg(F.sum(F.col("passes") * F.col("words") + F.col("part"))).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, total / shard_words))))
    dealt = deal_draws(blocks.groupBy("source_no").agg(F.sum("draws").alias("draws")), levels, seed)
    runs = Window.partitionBy("source_no").orderBy("shard")
    dealt = dealt.where("draws > 0").withColumn("last", F.sum("draws").over(runs))
    dealt = dealt.select("source_no", "shard", F.explode(F.expr("sequence(last - draws, last - 1)")).alias("draw"))
    pulls = blocks.where("draws > 0").withColumn("copy", F.explode(F.expr("sequence(0L, draws - 1)")))
    order = Window.partitionBy("source_no").orderBy("copy", "rank")
    pulls = pulls.select("source_no", "block", "copy", (F.row_number().over(order) - 1).cast("long").alias("draw"))
    pulls = pulls.join(dealt, ["source_no", "draw"]).groupBy("source_no", "block")
    pulls = pulls.agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("pulls"))
    drawn = written(blocks.join(pulls, ["source_no", "block"], "left"), "drawn")

    # Only a block that is taken in part needs to look at its single documents.
    cut = drawn.where("part > 0 and part < words").select("source_no", "block", "part")
    # There, documents up to a ticket are taken whole, and the one with that ticket in part.
    inside = Window.partitionBy("source_no", "block").orderBy("ticket").rowsBetween(Window.unboundedPreceding, 0)
    cut = placed.join(cut, ["source_no", "block"]).withColumn("start", F.sum("words").over(inside) - F.col("words"))
    cut = cut.where("start < part and part <= start + words")
    own = ((F.col("part") - F.col("start")) / F.col("rows")).cast("long").alias("own")
    drawn = written(drawn.join(cut.select("source_no", "block", F.col("ticket").alias("cut"), own), ["source_no", "block"], "left"), "cut")

    named = rows.join(targets, rows.source.eqNullSafe(targets.source), "left").drop("source", "extra", "passes")
    named = named.withColumn("block", block).join(
        drawn.select("source_no", "block", "passes", "part", "pulls", "cut", "own"), ["source_no", "block"], "left"
    )
    before_cut = (F.col("part") > 0) & (F.col("cut").isNull() | (F.col("ticket") < F.col("cut")))
    extra = F.when(F.col("ticket") == F.col("cut"), F.col("own")).when(before_cut, F.col("size")).otherwise(0)
    copies = F.expr(
        f"""filter(transform(coalesce(pulls, array()), pull -> named_struct(
            'shard', pull.shard,
            'words', if(pull.copy < passes, size, extra),
            'position', xxhash64({seed}, ticket, pull.copy))), copy -> copy.words > 0)"""
    )
    taken = F.col("passes") * F.col("size") + F.col("extra")
    return named.withColumn("extra", extra.cast("long")).select(
        "document", "size", "source_size", "target", taken.alias("taken"), copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole and repeated as often as it takes them; columns as in ``docs``.

    A document that the mix takes in part is in when at least half of it is.
    """
    plan = mix_sources(docs, **options)
    whole = plan.withColumn("copy", F.explode(F.filter("copies", lambda c: c.words * 2 >= F.col("size"))))
    return whole.select("document.*")
