"""Encoding jobs: every encoder is fitted on train rows and applied to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.fields import DENSE, SPARSE
from clicklab.functions import clean_label, fill_category, fill_clip, log_compress
from clicklab.operators import scaling as S
from clicklab.operators import vocab as V
from clicklab.operators.folds import inner_folds
from clicklab.operators.reshape import small_table, to_long
from clicklab.operators.target import prior, target_encode as _te, target_encode_oof as _te_oof
from clicklab.sources.tables import impressions

TOP_K = 20000
LINEAR_BINS = 20


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def top_k_vocab(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The K most frequent train values of each sparse field, ranked from 1."""
    return V.top_k_vocab(_split(impressions(spark, data_dir), "train"), SPARSE, k)


def top_k_codes(df: DataFrame, k: int = TOP_K, keep=None) -> DataFrame:
    """Sparse fields of ``df`` replaced by their train top-K rank (0 outside the vocabulary)."""
    vocab = V.top_k_vocab(_split(df, "train"), SPARSE, k)
    return V.top_k_encode(df, vocab, SPARSE, keep=keep)


def top_k_encode(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-K rank of each sparse value, 0 outside the train vocabulary."""
    return top_k_codes(impressions(spark, data_dir), k, keep=["imp_id"])


def collapse_rare(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Sparse values seen fewer than ``min_count`` times in train become 'Rare'."""
    df = impressions(spark, data_dir)
    return V.collapse_rare(df, _split(df, "train"), SPARSE, min_count, "-1")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted codes of train values, with a reserved code for unseen values."""
    df = impressions(spark, data_dir)
    return V.label_encode(df, _split(df, "train"), SPARSE, "-1")


def label_encode_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class count and unknown-class code per sparse field."""
    return V.label_encode_vocab(_split(impressions(spark, data_dir), "train"), SPARSE, "-1")


def label_encode_strict(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Sorted codes after rare collapsing, without an unknown class.

    Raises ``UnknownCategoryError`` before anything is returned when a test
    value has no class, which happens when a field's train rows produced no
    'Rare' value but its test rows bring one.
    """
    df = impressions(spark, data_dir)
    long = to_long(df, ["imp_id", "split"], SPARSE, lambda c: fill_category(c, "-1"))
    of = lambda split: F.count_if(F.col("split") == split).alias(split)
    counts = long.groupBy("feature", "value").agg(of("train"), of("test")).checkpoint()
    after = F.when(F.col("train") >= min_count, F.col("value")).otherwise(F.lit(V.RARE_TOKEN)).alias("value")
    classes = small_table(V.sorted_classes(counts.where("train > 0").select("feature", after), extra=None))
    unknown = counts.where("test > 0").select("feature", after).distinct().join(classes, ["feature", "value"], "left_anti")
    bad = unknown.select("feature").distinct().collect()
    if bad:
        names = ", ".join(sorted(r.feature for r in bad))
        raise V.UnknownCategoryError(f"test rows bring values without a class in: {names}")
    return V.encode_with_classes(long, classes, "imp_id", SPARSE, unknown=V.RARE_TOKEN)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of dense fields scaled to the train range."""
    df = impressions(spark, data_dir)
    return S.minmax_scale(df, _split(df, "train"), DENSE, log_compress)


def quantile_edges(spark: SparkSession, data_dir: str, n_bins: int = 16) -> DataFrame:
    """Equal-frequency train edges per dense field, repeats dropped."""
    return S.quantile_edges(_split(impressions(spark, data_dir), "train"), DENSE, n_bins, fill_clip)


def quantile_bin(spark: SparkSession, data_dir: str, n_bins: int = 16) -> DataFrame:
    """Bin of each clipped dense value against the train edges."""
    df = impressions(spark, data_dir)
    edges = S.collect_edges(S.quantile_edges(_split(df, "train"), DENSE, n_bins, fill_clip))
    return S.quantile_bin(df, edges, DENSE, fill_clip)


def linear_codes(df: DataFrame, k: int = TOP_K, n_bins: int = LINEAR_BINS) -> DataFrame:
    """(imp_id, split, label, C1..C26 top-K codes, I1..I13 bins of ln(1 + x))."""
    train = _split(df, "train")
    edges = S.collect_edges(S.quantile_edges(train, DENSE, n_bins, log_compress))
    bins = [S.bin_column(log_compress(c), edges.get(c, [])).alias(c) for c in DENSE]
    coded = top_k_codes(df, k, keep=["imp_id", "split", "label", *DENSE])
    return coded.select("imp_id", "split", clean_label("label").alias("label"), *SPARSE, *bins)


def linear_slots(df: DataFrame, k: int = TOP_K, n_bins: int = LINEAR_BINS) -> DataFrame:
    """(imp_id, split, label, slots): one-hot slots over train-seen codes."""
    codes = linear_codes(df, k, n_bins).checkpoint()
    slots = S.slot_table(_split(codes, "train"), [*SPARSE, *DENSE]).checkpoint()
    return S.attach_slots(codes, slots, [*SPARSE, *DENSE], ["imp_id", "split", "label"])


def linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic model's input: ascending one-hot slots per impression."""
    return linear_slots(impressions(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (impression, set slot)."""
    s = linear_slots(impressions(spark, data_dir))
    return s.select("imp_id", F.explode("slots").alias("slot"))


def tree_inputs(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """(imp_id, split, label, I1..I13 as ln(1 + x), C1..C26 top-K codes)."""
    coded = top_k_codes(df, k, keep=["imp_id", "split", "label", *DENSE])
    return coded.select(
        "imp_id", "split", clean_label("label").alias("label"), *[log_compress(c).alias(c) for c in DENSE], *SPARSE
    )


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted-tree input: log-compressed counts and top-K codes."""
    return tree_inputs(impressions(spark, data_dir))


def deep_inputs(df: DataFrame, k: int = TOP_K, scale_on: str = "all") -> DataFrame:
    """(imp_id, split, label, I1..I13 min-max scaled ln(1 + x), C1..C26 top-K codes).

    ``scale_on`` picks the rows the scaler is fitted on: 'all' or 'train'.
    """
    fit = df if scale_on == "all" else _split(df, "train")
    params = S.minmax_params(fit, DENSE, log_compress)
    coded = top_k_codes(df, k, keep=["imp_id", "split", "label", *DENSE])
    dense = [S.minmax_column(log_compress(c), *params[c]).alias(c) for c in DENSE]
    return coded.select("imp_id", "split", clean_label("label").alias("label"), *dense, *SPARSE)


def deep_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network input: scaled log counts and top-K codes."""
    return deep_inputs(impressions(spark, data_dir))


def assemble_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per impression: 13 log-compressed dense values and 26 top-K codes, in field order."""
    t = tree_inputs(impressions(spark, data_dir))
    return t.select(
        "imp_id", "label", F.array(*DENSE).alias("dense"), F.array(*[F.col(c).cast("int") for c in SPARSE]).alias("ids")
    )


def target_encode(spark: SparkSession, data_dir: str, smoothing: float = 10.0) -> DataFrame:
    """Smoothed click-rate encoding of test rows from all train rows."""
    df = impressions(spark, data_dir)
    return _te(_split(df, "test"), _split(df, "train"), SPARSE, smoothing, "-1")


def _train_with_inner_folds(df: DataFrame, seed: int) -> DataFrame:
    train = _split(df, "train")
    folds = inner_folds(train, 5, seed)
    return train.join(folds, "imp_id")


def target_encode_oof(spark: SparkSession, data_dir: str, smoothing: float = 10.0, seed: int = 2026) -> DataFrame:
    """Out-of-fold smoothed encoding of train rows over stratified inner folds."""
    df = impressions(spark, data_dir)
    train = _train_with_inner_folds(df, seed)
    return _te_oof(train, SPARSE, smoothing, "-1")


def target_encode_plain(spark: SparkSession, data_dir: str, seed: int = 2026) -> DataFrame:
    """Unsmoothed encoding: out-of-fold for train rows, from all train rows for test rows."""
    df = impressions(spark, data_dir)
    train = _train_with_inner_folds(df, seed)
    g = prior(train)
    tr = _te_oof(train, SPARSE, 0.0, "-1", suffix="_te", g=g)
    te = _te(_split(df, "test"), _split(df, "train"), SPARSE, 0.0, "-1", suffix="_te", g=g)
    te = te.select("imp_id", F.lit(None).cast("int").alias("fold"), *[f"{c}_te" for c in SPARSE])
    return tr.unionByName(te)


# DuckDB SQL over the tables as views, stating what the encoding jobs return.

TOP_K_VOCAB_SQL = "SELECT feature, value, CAST(rank AS INTEGER) AS rank, n FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, value, n, row_number() OVER (ORDER BY n DESC, value) AS rank
FROM (SELECT coalesce({c}, 'unk') AS value, count(*) AS n FROM impressions WHERE split = 'train' GROUP BY 1)"""
    for c in SPARSE
) + f"\n) WHERE rank <= {TOP_K}"

TOP_K_ENCODE_SQL = f"WITH vocab AS ({TOP_K_VOCAB_SQL})\nSELECT i.imp_id, " + ", ".join(
    f"CAST(coalesce(v{n}.rank, 0) AS INTEGER) AS {c}" for n, c in enumerate(SPARSE)
) + "\nFROM impressions i\n" + "\n".join(
    f"LEFT JOIN vocab v{n} ON v{n}.feature = '{c}' AND v{n}.value = coalesce(i.{c}, 'unk')" for n, c in enumerate(SPARSE)
)

LABEL_ENCODE_SQL = "WITH classes AS (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT coalesce({c}, '-1') AS value FROM impressions WHERE split = 'train'
      UNION SELECT '__UNK__')"""
    for c in SPARSE
) + ")\nSELECT i.imp_id, " + ", ".join(
    f"coalesce(k{n}.code, u{n}.code) AS {c}" for n, c in enumerate(SPARSE)
) + "\nFROM impressions i\n" + "\n".join(
    f"LEFT JOIN classes k{n} ON k{n}.feature = '{c}' AND k{n}.value = coalesce(i.{c}, '-1')\n"
    f"LEFT JOIN classes u{n} ON u{n}.feature = '{c}' AND u{n}.value = '__UNK__'"
    for n, c in enumerate(SPARSE)
)
