"""Exact ranking metrics and log loss, grouped by model, fold or split.

Scores are first grouped by distinct value (a map-side combined
aggregation); running counts over the distinct scores then give the exact
AUC with ties counted half, the ROC points and the trapezoid area.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklab.functions import clean_label
from clicklab.operators.ordering import running_sum, score_bucket
from clicklab.session import checkpoint_root

LOGLOSS_EPS = 1e-7
_NB = 65536


def label_scores(predictions: DataFrame, impressions: DataFrame, split: str | None = "test") -> DataFrame:
    """Stored scores with their labels: copies of (model, row_id) count once, null label as 0."""
    p = predictions.repartition("row_id").dropDuplicates(["model", "row_id"])  # dealt once, for the copies and for the labels
    if split is not None:
        p = p.where(F.col("split") == split)
    labels = impressions.select(F.col("imp_id").alias("row_id"), F.col("label").alias("_label"))
    return p.join(labels, "row_id", "left").withColumn("y", clean_label("_label")).drop("_label")


def score_groups(scored: DataFrame, by: Sequence[str], score: str = "p", y: str = "y") -> DataFrame:
    """(by..., p, pos, neg): label counts per distinct score."""
    return scored.groupBy(*by, score).agg(
        F.sum(F.col(y)).cast("long").alias("pos"), F.sum(1 - F.col(y)).cast("long").alias("neg")
    )


def _auc_sums(scored: DataFrame, by: list[str], score: str, y: str, buckets: int, **sums: Column) -> DataFrame:
    """(by..., auc, positives, negatives, sums...); ``sums`` are added over distinct scores with their counts ``pos`` and ``neg``.

    Each bucket of scores counts the negatives below its own positives; those of
    lower buckets are added to the bucket as a whole, so no score is looked up again.
    """
    g = score_groups(scored, by, score, y).withColumn("_bucket", score_bucket(score, buckets))
    within = Window.partitionBy(*by, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_below", F.coalesce(F.sum("neg").over(within), F.lit(0)))
    part = g.groupBy(*by, "_bucket").agg(
        F.sum(F.col("pos").cast("double") * (F.col("_below").cast("double") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), *[c.alias(name) for name, c in sums.items()],
    )
    lower = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    part = part.withColumn("_below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    total = part.groupBy(*by).agg(
        F.sum(F.col("_num") + F.col("pos").cast("double") * F.col("_below").cast("double")).alias("_num"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), *[F.sum(name).alias(name) for name in sums],
    )
    denom = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return total.select(*by, F.when(denom > 0, F.col("_num") / denom).alias("auc"), "positives", "negatives", *sums)


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = "p", y: str = "y") -> DataFrame:
    """(by..., auc, positives, negatives); auc is null when a class is absent."""
    return _auc_sums(scored, list(by), score, y, _NB)


def log_loss(scored: DataFrame, by: Sequence[str], score: str = "p", y: str = "y", eps: float = LOGLOSS_EPS) -> DataFrame:
    """(by..., logloss, rows): mean cross-entropy of scores clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col(y) * F.log(q) + (1 - F.col(y)) * F.log(1 - q))
    return scored.groupBy(*by).agg(F.avg(ll).alias("logloss"), F.count(F.lit(1)).alias("rows"))


def roc_curve(scored: DataFrame, by: Sequence[str], score: str = "p", y: str = "y") -> DataFrame:
    """(by..., point, threshold, fpr, tpr): ROC points with collinear inner points removed.

    An inner point is kept when the label counts at it and at the next score
    differ (a non-zero second difference of tp or fp); (0, 0) comes first.
    Scores are counted within buckets; a small table of buckets holds what the
    higher ones add and whether a bucket's last score differs from the next.
    """
    by = list(by)
    g = score_groups(scored, by, score, y).withColumn("_bucket", score_bucket(score, _NB)).withColumn("_own", F.struct("pos", "neg"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(F.desc(score))
    so_far, before = inside.rowsBetween(Window.unboundedPreceding, 0), inside.rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_turn", F.col("_own") != F.lead("_own").over(inside))  # null at the last score of a bucket
    g = g.select(
        *by, score, "_bucket", "_own", "_turn", F.row_number().over(inside).alias("_place"), F.sum("pos").over(so_far).alias("_tp"),
        F.sum("neg").over(so_far).alias("_fp"), F.coalesce(F.sum(F.col("_turn").cast("long")).over(before), F.lit(0)).alias("_turns"),
    )
    buckets = g.groupBy(*by, "_bucket").agg(
        F.max("_tp").alias("_pos"), F.max("_fp").alias("_neg"), F.count_if("_turn").alias("_inner"),
        F.min_by("_own", "_place").alias("_first"), F.max_by("_own", "_place").alias("_last"), F.min_by("_turn", "_place").alias("_opens"),
    )
    down = Window.partitionBy(*by).orderBy(F.desc("_bucket"))
    higher, everywhere = down.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*by)
    buckets = buckets.withColumn("_last_turn", F.coalesce(F.col("_last") != F.lead("_first").over(down), F.lit(True)))
    above = lambda n: F.coalesce(F.sum(n).over(higher), F.lit(0))
    buckets = buckets.select(
        *by, "_bucket", "_last_turn", above("_pos").alias("_tp_above"), above("_neg").alias("_fp_above"),
        above(F.col("_inner") + F.col("_last_turn").cast("long")).alias("_turns_above"), (F.row_number().over(down) == 1).alias("_top"),
        F.first(F.coalesce("_opens", "_last_turn")).over(down).alias("_top_turn"), F.sum("_pos").over(everywhere).alias("_P"), F.sum("_neg").over(everywhere).alias("_N"),
    ).where((F.col("_P") > 0) & (F.col("_N") > 0))
    top = F.col("_top") & (F.col("_place") == 1)
    kept = g.join(buckets, [*by, "_bucket"]).where(top | F.coalesce("_turn", "_last_turn"))
    # The highest score is a point even where it doesn't turn; then it moves all others up by one.
    moved = F.when(top | F.col("_top_turn"), 1).otherwise(2)
    points = kept.select(
        *by,
        (F.col("_turns_above") + F.col("_turns") + moved).cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        ((F.col("_fp_above") + F.col("_fp")) / F.col("_N")).alias("fpr"),
        ((F.col("_tp_above") + F.col("_tp")) / F.col("_P")).alias("tpr"),
    )
    none = F.struct(F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    point = F.struct("point", "threshold", "fpr", "tpr")
    both = F.when(F.col("point") == 1, F.array(none, point)).otherwise(F.array(point))
    return points.select(*by, F.explode(both).alias("_point")).select(*by, "_point.*")


def curve_area(scored: DataFrame, by: Sequence[str], score: str = "p", y: str = "y") -> DataFrame:
    """(by..., area): trapezoids between consecutive ROC points from (0, 0)."""
    by = list(by)
    g = score_groups(scored, by, score, y)
    g = running_sum(g, by, F.lit(_NB - 1) - score_bucket(score, _NB), [F.desc(score)], weight=F.col("pos"), out="tp", inclusive=True)
    # Each score's trapezoid: width neg / N, heights tp before and tp after, over P.
    piece = F.col("neg").cast("double") * (2.0 * (F.col("tp") - F.col("pos")) + F.col("pos")) / 2.0
    agg = g.groupBy(*by).agg(F.sum(piece).alias("_a"), F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    denom = F.col("_P").cast("double") * F.col("_N").cast("double")
    return agg.select(*by, F.when(denom > 0, F.col("_a") / denom).alias("area"))


def auc_logloss(scored: DataFrame, by: Sequence[str], score: str = "p", y: str = "y", buckets: int = _NB) -> DataFrame:
    """(by..., auc, logloss, rows)."""
    return quality(scored, by, score, y, buckets).select(*by, "auc", "logloss", "rows")


def quality(scored: DataFrame, by: Sequence[str], score: str = "p", y: str = "y", buckets: int = _NB) -> DataFrame:
    """(by..., rows, click_rate, mean_p, auc, logloss), all from one count of labels for each distinct score.

    With one bucket, rows that are already dealt by columns of ``by`` are not shuffled again.
    """
    q = F.least(F.greatest(F.col(score), F.lit(LOGLOSS_EPS)), F.lit(1 - LOGLOSS_EPS))
    loss = -(F.col("pos") * F.log(q) + F.col("neg") * F.log(1 - q))
    s = _auc_sums(scored, list(by), score, y, buckets, _loss=F.sum(loss), _p=F.sum(F.col(score) * (F.col("pos") + F.col("neg"))))
    rows = F.col("positives") + F.col("negatives")
    return s.select(*by, rows.alias("rows"), (F.col("positives") / rows).alias("click_rate"), (F.col("_p") / rows).alias("mean_p"), "auc", (F.col("_loss") / rows).alias("logloss"))


def approx_roc_auc(scored: DataFrame, by: Sequence[str], score: str = "p", y: str = "y", n_bins: int = 1 << 20) -> DataFrame:
    """AUC from fixed-width score bins; pairs within one bin count as ties.

    Only (groups x bins) counts are shuffled. The error is at most half the
    share of positive-negative pairs that fall in one bin, which
    ``max_error`` reports.
    """
    by = list(by)
    binned = scored.groupBy(*by, score_bucket(score, n_bins).alias("_bin")).agg(
        F.sum(F.col(y)).cast("long").alias("pos"), F.sum(1 - F.col(y)).cast("long").alias("neg")
    )
    g = running_sum(binned, by, (F.col("_bin") / 16).cast("long"), ["_bin"], weight=F.col("neg"), out="neg_below")
    agg = g.groupBy(*by).agg(
        F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg") / 2.0)).alias("_num"),
        F.sum(F.col("pos").cast("double") * F.col("neg").cast("double")).alias("_tied"),
        F.sum("pos").alias("_P"),
        F.sum("neg").alias("_N"),
    )
    denom = F.col("_P").cast("double") * F.col("_N").cast("double")
    return agg.select(
        *by,
        F.when(denom > 0, F.col("_num") / denom).alias("approx_auc"),
        F.when(denom > 0, F.col("_tied") / denom / 2.0).alias("max_error"),
    )


def auc_gains(scored: DataFrame, id_col: str = "row_id", model: str = "model", score: str = "p", y: str = "y") -> DataFrame:
    """(model_a, model_b, rows, auc_a, auc_b, gain, std_error, z) for each pair of models over the rows that both scored.

    A positive's placement is the share of negatives below it, a negative's the
    share of positives above it, equal scores counted half. The mean placement
    of the positives is the AUC, and as two models place the same rows, the
    variance of the differences gives the standard error of their gain.
    """
    own = scored.select(id_col, F.col(y).alias("_y"), F.struct(F.col(model).alias("model"), F.col(score).alias("p")).alias("_s"))
    rows = own.groupBy(id_col, "_y").agg(F.collect_list("_s").alias("_all"))
    cells = rows.select(id_col, "_y", F.col("_all.model").alias("_with"), F.explode("_all").alias("_s")).select(id_col, "_y", "_with", "_s.*")
    cells = cells.withColumn("_bucket", score_bucket("p", 4096))
    # Labels by model, bucket and other model: a small table, whose running sums are what lower buckets add.
    checkpoint_root(scored.sparkSession)
    sums = cells.select("model", "_bucket", "_y", F.explode("_with").alias("_other")).groupBy("model", "_other", "_bucket")
    sums = sums.agg(F.count_if(F.col("_y") == 0).alias("n0"), F.count_if(F.col("_y") == 1).alias("n1")).checkpoint()
    names = sorted(r.model for r in sums.select("model").distinct().collect())
    lower = Window.partitionBy("model", "_other").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("model", "_other")
    known = [x for k in (0, 1) for x in (F.coalesce(F.sum(f"n{k}").over(lower), F.lit(0)).alias(f"below{k}"), F.sum(f"n{k}").over(every).alias(f"all{k}"))]
    lists = sums.select("model", "_other", "_bucket", *known).groupBy("model", "_bucket")
    lists = lists.agg(F.map_from_entries(F.collect_list(F.struct("_other", F.struct("below0", "all0", "below1", "all1")))).alias("_known"))
    cells = cells.select("model", id_col, "_y", "p", "_bucket", *[F.array_contains("_with", m).alias(f"_with{i}") for i, m in enumerate(names)])
    up_to = Window.partitionBy("model", "_bucket").orderBy("p").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy("model", "_bucket", "p")

    def place(i: int, other: str) -> Column:
        """The share of the other class on the far side of a row, among the rows that ``other`` scored too."""
        known = F.col("_known")[other]
        n = [F.count_if(F.col(f"_with{i}") & (F.col("_y") == k)) for k in (0, 1)]
        lower = [known[f"below{k}"] + n[k].over(up_to) - n[k].over(equal) / 2 for k in (0, 1)]
        share = lambda part, k: F.when(known[f"all{k}"] > 0, part / known[f"all{k}"])
        return F.when(F.col("_y") == 1, share(lower[0], 0)).otherwise(share(known["all1"] - lower[1], 1))

    placed = cells.join(lists, ["model", "_bucket"]).select(id_col, "_y", F.struct("model", F.array(*[place(i, m) for i, m in enumerate(names)]).alias("at")).alias("_s"))
    both = placed.groupBy(id_col, "_y").agg(F.collect_list("_s").alias("_all")).select("_y", "_all", F.explode("_all").alias("_a"))
    both = both.select("_y", "_a", F.explode("_all").alias("_b")).where("_a.model < _b.model")
    number = lambda m: F.array_position(F.array(*map(F.lit, names)), m).cast("int") - 1
    at = lambda one, other: F.get(F.col(f"{one}.at"), number(F.col(f"{other}.model")))
    both = both.select("_y", F.col("_a.model").alias("model_a"), F.col("_b.model").alias("model_b"), at("_a", "_b").alias("a"), at("_b", "_a").alias("b"))
    pair = ["model_a", "model_b"]
    of = lambda label, c: F.when(F.col("_y") == label, c)
    change = F.col("b") - F.col("a")
    found = both.groupBy(*pair).agg(
        F.count("*").alias("rows"), F.avg(of(1, F.col("a"))).alias("auc_a"), F.avg(of(1, F.col("b"))).alias("auc_b"),
        *[F.count_if(F.col("_y") == k).alias(f"_n{k}") for k in (0, 1)], *[F.var_samp(of(k, change)).alias(f"_var{k}") for k in (0, 1)],
    )
    error = F.when((F.col("_n0") > 1) & (F.col("_n1") > 1), F.sqrt(F.col("_var1") / F.col("_n1") + F.col("_var0") / F.col("_n0")))
    found = found.withColumn("gain", F.col("auc_b") - F.col("auc_a")).withColumn("std_error", error)
    models = sums.select("model").distinct()
    pairs = models.select(F.col("model").alias("model_a")).join(F.broadcast(models.select(F.col("model").alias("model_b"))), F.expr("model_a < model_b"))
    z = F.when(F.col("std_error") > 0, F.col("gain") / F.col("std_error"))
    return pairs.join(found, pair, "left").select(*pair, F.coalesce("rows", F.lit(0)).alias("rows"), "auc_a", "auc_b", "gain", "std_error", z.alias("z"))
