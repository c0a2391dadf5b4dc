"""Rearrange texts for infilling: a model sees what comes before and after a gap, then the gap.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end
behind markers.  Cuts fall between units: a run of letters or any single other character.
Counting the units of a text gives a regular expression of its own, whose counted groups take
the three parts in one match.  The groups are possessive, so matching never backtracks and needs
no more memory for a long text.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens.sources.tables import table_path

UNIT = "[A-Za-z]+|[^A-Za-z]"
_UNITS = "((?:[A-Za-z]++|[^A-Za-z]){"
MARKS = "<P>|<S>|<M>"
#: Order of the parts by form, and how to put them back.
LAYOUTS = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}
ORIGINALS = {"psm": ("(?s)\\A<P>(.*?)<S>(.*?)<M>(.*)\\z", "$1$3$2"), "spm": ("(?s)\\A<S>(.*?)<P>(.*?)<M>(.*)\\z", "$2$3$1")}


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the doc_id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def for_infilling(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Each document's text with its middle moved to the end: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` counts the text's units.  Both cuts are drawn evenly from the n + 1 places between them.
    ``form`` is psm (prefix, suffix, middle), spm (suffix first) or plain, which leaves the text
    as it is and has no lengths.  Plain are ``plain_percent`` of the texts, drawn by doc_id, and all
    that are empty, hold a marker or have no doc_id.  A null text counts as empty.
    """
    first, second, plain, order = _draws(seed)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    places = [F.pmod(draw, F.col("n") + 1) for draw in (first, second)]
    whole = F.col("doc_id").isNull() | (F.col("text") == "") | F.col("text").rlike(MARKS) | (plain % 100 >= 100 - plain_percent)
    form = F.when(whole, "plain").when(order % 100 < spm_percent, "spm").otherwise("psm")
    texts = texts.withColumns({"form": form, "begin": F.least(*places), "end": F.greatest(*places)})
    parts = F.concat(F.lit("(?s)\\A" + _UNITS), "begin", F.lit("}+)" + _UNITS), F.col("end") - F.col("begin"), F.lit("}+)(.*+)\\z"))
    layout = F.when(F.col("form") == "spm", LAYOUTS["spm"]).otherwise(LAYOUTS["psm"])
    texts = texts.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", parts, layout)))
    at = {mark: F.instr("output", f"<{mark}>") for mark in "PSM"}
    prefix = F.when(F.col("form") == "psm", at["S"] - 4).when(F.col("form") == "spm", at["M"] - at["P"] - 3)
    middle = F.when(F.col("form") != "plain", F.length("output") - at["M"] - 2)
    return texts.select("doc_id", "n", "form", prefix.cast("long").alias("prefix_chars"), middle.cast("long").alias("middle_chars"), "output")


def original_text(output: str, form: str) -> Column:
    """The text behind an output of :func:`for_infilling`; both arguments name columns."""
    restored = F.col(output)
    for name, (pattern, parts) in ORIGINALS.items():
        restored = F.when(F.col(form) == name, F.regexp_replace(output, pattern, parts)).otherwise(restored)
    return restored


def infilling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents rearranged for infilling, with digests of the output and of the text restored from it."""
    found = for_infilling(spark.read.parquet(table_path(sf_dir, "documents")))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text("output", "form"), 256).alias("restored_sha256")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
