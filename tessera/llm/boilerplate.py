"""Lines that many sites share, such as menus and notices, found and removed.

Lines that enough texts hold get a HyperLogLog sketch of their sites, merged by aggregation.
Only lines whose estimate lies near the threshold are counted exactly. Lines are compared
lower-cased, with runs of white space as one space; blank lines are never boilerplate. A
null text stays null, a null site counts as no site.

A text that many sites copy whole isn't boilerplate, so all copies of a text count as one,
on one of their sites. Shared lines that follow each other for many words are a passage,
such as an article that many sites print beside text of their own: it stays in one text and
goes from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_folder

#: Relative error beyond which a sketch of 2**12 registers practically never goes.
MARGIN = 0.1


def compared(line: Column) -> Column:
    """A line as it is compared with others; blank ones are empty."""
    return F.trim(F.regexp_replace(F.lower(line), "\\s+", " "))


def distinct_texts(docs: DataFrame, text: str, site: str) -> DataFrame:
    """digest, lines and site of each different text; lines have a hash and a number of words.

    The site is one of those that have the text, picked by a hash that differs from text
    to text: texts copied to the same sites are spread over them.
    """
    lines = F.filter(F.transform(F.split(text, "\n"), compared), lambda x: x != "")
    lines = F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("line"), F.size(F.split(x, " ")).alias("words")))
    found = docs.where(F.col(text).isNotNull()).select(F.unhex(F.md5(text)).alias("digest"), lines.alias("lines"), F.col(site).cast("string").alias("site"))
    order = F.when(F.col("site").isNotNull(), F.xxhash64("digest", "site"))
    return found.groupBy("digest").agg(F.first("lines").alias("lines"), F.min_by("site", order).alias("site"))


def shared_lines(lines: DataFrame, min_sites: int = 10) -> DataFrame:
    """The lines that stand on min_sites sites or more, from rows of line and site."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("sites"))
    likely = spread.where(F.col("sites") >= min_sites * (1 - MARGIN))
    sure = F.col("sites") > min_sites * (1 + MARGIN)
    exact = lines.join(likely.where(~sure).select("line"), "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    return likely.where(sure).select("line").unionByName(exact.where(F.col("sites") >= min_sites).select("line"))


def lines_to_remove(shared: DataFrame, passage_words: int = 50) -> DataFrame:
    """digest and gone, the lines that each text loses, from its shared lines.

    shared has rows of digest, at (the line's place in the text), line and words. A passage
    has passage_words words or more in shared lines that follow each other; each of its
    lines stays in the text of the least digest that has it in a passage.
    """
    in_text = Window.partitionBy("digest").orderBy("at")
    runs = shared.withColumn("run", F.col("at") - F.row_number().over(in_text))
    runs = runs.withColumn("passage", F.sum("words").over(Window.partitionBy("digest", "run")) >= passage_words)
    homes = runs.where("passage").groupBy("line").agg(F.min("digest").alias("home"))
    stays = F.coalesce(F.col("passage") & (F.col("home") == F.col("digest")), F.lit(False))
    judged = runs.join(homes, "line", "left").groupBy("digest", "line").agg(F.max(stays).alias("stays"))
    return judged.where("not stays").groupBy("digest").agg(F.collect_set("line").alias("gone"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, text: str = "text", site: str = "source", passage_words: int = 50) -> DataFrame:
    """docs without the lines that min_sites sites share, plus n_lines and n_removed.

    Documents are matched to their lines by a digest of the text, so that copies need one
    row and neither ids nor other columns matter. Columns named like an added one are
    replaced.
    """
    folder = scratch_folder(docs.sparkSession, "lines")

    def written(table: DataFrame, name: str) -> DataFrame:
        # Spark knows a written table's size, and sends it to all tasks only if it is small.
        table.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    texts = written(distinct_texts(docs, text, site), "texts")
    held = texts.select("digest", "site", F.posexplode("lines").alias("at", "of")).select("digest", "site", "at", "of.*")
    # Fewer texts than min_sites can't stand on as many sites.
    often = written(held.groupBy("line").agg(F.count("*").alias("times")).where(F.col("times") >= min_sites).select("line"), "often")
    common = written(held.join(often, "line"), "common")
    gone = written(lines_to_remove(common.join(shared_lines(common, min_sites), "line"), passage_words), "gone")

    rows = docs.drop("n_lines", "n_removed").select(F.struct("*").alias("row"), F.unhex(F.md5(text)).alias("digest"))
    lines = F.split(F.col("row")[text], "\n")
    keep = F.filter(lines, lambda x: ~F.array_contains(F.col("gone"), F.xxhash64(compared(x))))
    cut = rows.join(gone, "digest", "left").withColumn("kept", F.when(F.col("gone").isNotNull(), keep))
    new = F.when(F.col("kept").isNull(), F.col("row")[text]).otherwise(F.concat_ws("\n", "kept"))
    columns = [(new if c == text else F.col("row")[c]).alias(c) for c in rows.schema["row"].dataType.names]
    return cut.select(
        *columns, F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long").alias("n_removed"))
