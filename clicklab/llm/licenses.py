"""Licence texts and notices in documents, by word bigrams shared with templates.

A template is compared with windows of a document's words of its own length,
across line breaks, by the Dice coefficient of their word bigrams. Which
windows are worth it follows from sizes: a good score needs so many of the
template's bigrams that one of its few rarest must be among them, so a document
with none of these is never compared. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklab.llm.license_texts import TEXTS
from clicklab.llm.shingles import normal_words, shingles
from clicklab.llm.tables import small_side


def notices(spark: SparkSession) -> DataFrame:
    """(license, text) of usual licence texts, standard headers and one-line notices."""
    return spark.createDataFrame(TEXTS, "license string, text string")


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """(doc_id, license, n_notices, dice) for each licence that a document has a text or notice of.

    ``templates`` has license and text. A window starts and ends with a bigram
    of the template and is at most as long. It is a notice if its Dice
    coefficient is at least ``percent`` / 100; a word pair that the template
    lacks counts each time. Of overlapping notices the one with the best score
    stays, then that of the longest template, then the first licence by name,
    then the first in the text. ``dice`` is the best score of a licence.

    Null and empty texts have no notice. Texts and templates of one word are
    compared by that word. Rows that share an id count as one document, its
    equal texts once, and rows without an id are one document with a null id.
    Other columns are ignored.
    """
    bigrams = lambda c: shingles(normal_words(F.col(c).cast("string")), 2)
    known = templates.select("license", bigrams("text").alias("all")).where("size(all) > 0").distinct()
    known = known.select("license", F.xxhash64("all").alias("template"), F.size("all").alias("length"), F.array_distinct("all").alias("own"))
    known = small_side(known.select("license", "template", "length", F.size("own").alias("n"), F.explode("own").alias("bigram")))
    places = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("key"), F.posexplode(bigrams(text_col)).alias("place", "bigram"))

    seen = places.join(F.broadcast(known.select("bigram").distinct()), "bigram").groupBy("bigram").agg(F.count("*").alias("seen"))
    rarest = F.row_number().over(Window.partitionBy("license", "template").orderBy(F.coalesce("seen", F.lit(0)), "bigram"))
    # A score of d needs d / (2 - d) of the n bigrams; what may be missing, and one more, can't all be missing.
    spare = F.floor(F.col("n") * (200 - 2 * percent) / (200 - percent)) + 1
    telling = small_side(known.join(seen, "bigram", "left").withColumn("rank", rarest).where(F.col("rank") <= spare).select("bigram", "template"))
    found = small_side(places.join(telling, "bigram").select("key", "template").distinct())

    hits = places.join(known, "bigram").join(found, ["key", "template"], "left_semi").distinct().withColumn("at", F.col("place") / F.col("length"))
    window = "over (partition by doc_id, key, license, template order by at range between current row and 0.9999999D following)"
    hits = hits.selectExpr("doc_id", "key", "license", "n", "place as start", f"max(place) {window} as end", f"count(*) {window} as places", f"size(collect_set(bigram) {window}) as common")
    hits = hits.withColumn("both", F.expr("n + common + (end - start + 1 - places)")).where(200 * F.col("common") >= percent * F.col("both"))

    # Notices that touch are settled together, the best first.
    text = Window.partitionBy("doc_id", "key").orderBy("start", "end", "license", "n")
    reach = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    apart = hits.withColumn("new", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int"))
    apart = apart.withColumn("group", F.sum("new").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    rival = F.struct((-2 * F.col("common") / F.col("both")).alias("score"), (-F.col("n")).alias("size"), "license", "start", "end")
    settled = apart.groupBy("doc_id", "key", "group").agg(F.array_sort(F.collect_list(rival)).alias("rivals"))
    stay = "reduce(rivals, slice(rivals, 1, 0), (kept, r) -> if(exists(kept, k -> k.start <= r.end and r.start <= k.end), kept, concat(kept, array(r))))"
    best = settled.select("doc_id", F.explode(F.expr(stay)).alias("r"))
    return best.groupBy("doc_id", "r.license").agg(F.count("*").alias("n_notices"), F.max(-F.col("r.score")).alias("dice"))
