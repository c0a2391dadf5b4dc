"""Mix sources to target weights from fixed-length blocks, with DataFrame operations only.

Each source's words are laid end to end, document by document, and packed into blocks.  Every
output slot of a source is dealt to a shard at random, so a shard's source counts are a
multinomial draw around the target weights.  A permutation of the source's block numbers turns
slots into blocks, so each pass over a source takes every block once before any comes again.
Slots and blocks then meet in a join by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinlens.llm.storage import one_row_per_document, stored
from cabinlens.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
#: Words per range of documents that one task numbers, and slots per shard, about.
RANGE_WORDS, SHARD_SLOTS = 1 << 21, 1 << 13
#: Steps of the permutations; a source uses one that does not divide its number of blocks.
STEPS = (1_000_003, 999_983)


def targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Share out the words of all sources by weight: (source, source_size, target).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again.  No target exceeds
    ``most`` times its source's size; what is above is shared again by weight among the others.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limits in the order of limit by weight; each that does leaves the rest more.
    before = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.encode("source", "UTF-8")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = weighed.withColumn("full", F.col("limit") * weights <= left * F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    share = rest * F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return level.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(share).alias("target"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class Mixture:
    """A planned mixture of documents: which words of which document go to which slot.

    ``sized`` holds (doc_id, source, size); ``sources`` each source's size, target, blocks and
    slots; ``pieces`` (shard, slot, doc_id, first, words), the stretches of documents in order.
    Null texts have no words.  Rows without a doc_id are left out; of rows that share one, one
    counts.  The same documents always give the same mixture.
    """

    def __init__(self, documents: DataFrame, block: int = 128, most: float = 3.0):
        documents = one_row_per_document(documents, "source", "text")
        self.sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
        totals = self.sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        blocks = F.ceil(F.col("source_size") / block)
        sources = targets(totals, most).withColumn("blocks", blocks)
        slots = F.round(F.col("target") * F.col("blocks") / F.col("source_size"))
        sources = sources.withColumn("slots", F.when(F.col("source_size") > 0, F.least(slots, most * F.col("blocks"))).otherwise(0).cast("long"))
        self.sources = stored(sources.withColumn("source_no", F.xxhash64(F.col("source").isNull(), "source")), "sources")
        # Slots are made from a tiny table, so their size must not be guessed from it.
        self.pieces = self._slots().hint("merge").join(self._blocks(block), ["source_no", "block"]).select("shard", "slot", "doc_id", "first", "words")

    def _blocks(self, block: int) -> DataFrame:
        """The stretch of each document in each block that it reaches into."""
        total = self.sources.agg(F.sum("source_size")).first()[0] or 0
        number = F.xxhash64(F.col("source").isNull(), "source").alias("source_no")
        rows = self.sized.where("size > 0").select("doc_id", number, "size", F.pmod(F.xxhash64("doc_id"), F.lit(total // RANGE_WORDS + 1)).alias("range"))
        # Running totals in two steps, so that no task needs all documents of a source.
        ranges = rows.groupBy("source_no", "range").agg(F.sum("size").alias("held"))
        before = Window.partitionBy("source_no").orderBy("range")
        ranges = ranges.select("source_no", "range", (F.sum("held").over(before) - F.col("held")).alias("base"))
        inside = Window.partitionBy("source_no", "range").orderBy("doc_id")
        placed = rows.withColumn("start", F.sum("size").over(inside) - F.col("size")).join(ranges, ["source_no", "range"])
        placed = placed.withColumn("start", F.col("start") + F.col("base"))
        reached = placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
        first = F.greatest(F.col("block") * block - F.col("start"), F.lit(0))
        end = F.least((F.col("block") + 1) * block - F.col("start"), F.col("size"))
        return reached.select("source_no", "block", "doc_id", first.alias("first"), (end - first).alias("words"))

    def _slots(self) -> DataFrame:
        """Every output slot with its shard and the block that fills it."""
        total = self.sources.agg(F.sum("slots")).first()[0] or 0
        spans = self.sources.where("slots > 0").select("source_no", "blocks", "slots", F.explode(F.expr("sequence(0, (slots - 1) div 4096)")).alias("span"))
        turns = spans.repartition("source_no", "span").withColumn("turn", F.explode(F.expr("sequence(span * 4096, least(span * 4096 + 4096, slots) - 1)")))
        step = F.when(F.col("blocks") % STEPS[0] == 0, STEPS[1]).otherwise(STEPS[0])
        shift = F.pmod(F.xxhash64("source_no", F.expr("turn div blocks")), "blocks")
        draw = F.xxhash64(F.lit("slot"), "source_no", "turn")
        return turns.select("source_no", F.pmod(F.col("turn") % F.col("blocks") * step + shift, "blocks").alias("block"), F.pmod(draw, F.lit(total // SHARD_SLOTS + 1)).alias("shard"), F.xxhash64(draw).alias("slot"))

    def taken(self) -> DataFrame:
        """Per document its size, its source's size and target, and the words that the mixture takes."""
        taken = self.pieces.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        sources = self.sources.select(F.col("source").alias("_source"), "source_size", "target")
        rows = self.sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "doc_id", "left")
        return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

    def texts(self, documents: DataFrame) -> DataFrame:
        """The mixture itself: (shard, slot, doc_id, source, text), one row per stretch of a document."""
        pieces = self.pieces.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "slot", "first", "words")).alias("pieces"))
        rows = one_row_per_document(documents, "source", "text").join(pieces, "doc_id")
        # One-element arrays hold the split text, so that it is split once and not per piece.
        words = F.array(F.split(F.regexp_replace("text", f"^{GAP}", ""), GAP))
        cut = F.transform(words, lambda all_words: F.transform("pieces", lambda p: F.struct(p.shard.alias("shard"), p.slot.alias("slot"), F.array_join(F.slice(all_words, p["first"].cast("int") + 1, p.words.cast("int")), " ").alias("text"))))
        return rows.select("doc_id", "source", F.explode(F.element_at(cut, 1)).alias("piece")).select("piece.shard", "piece.slot", "doc_id", "source", "piece.text")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes, repeats included."""
    return Mixture(spark.read.parquet(table_path(sf_dir, "documents"))).taken()
