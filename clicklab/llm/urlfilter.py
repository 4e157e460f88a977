"""Allow and block rules for URLs by a sort-merge range join.

A host's labels are written in reverse, so that a domain's key begins those of
its subdomains, and a rule is the interval of all keys that begin with its
own. Keys are sorted once together with the rules; a sweep over them keeps the
rules whose interval is open on a stack, innermost last.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.llm.tables import small_side
from clicklab.session import checkpoint_root


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each key the innermost open rule. Rows come by part and key, a rule before equal keys."""
    part, stack = None, []
    for batch in batches:
        hosts, paths, rules = [], [], []
        for p, key, rule, host, path in zip(*(batch.column(c).to_pylist() for c in ("part", "key", "rule", "host", "path"))):
            if p != part:
                part, stack = p, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule))
            elif stack:
                hosts.append(host)
                paths.append(path)
                rules.append(stack[-1][1])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in (hosts, paths, rules)], ["host", "path", "rule"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow", parts: int = 64) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path begins with the rule's. The rule with the
    longest host and path wins; without one, ``default`` holds.

    A subdomain's paths don't lie beside its domain's, so a URL has a key for
    each suffix of its host. Equal URLs are judged once. Keys are dealt into
    ``parts`` by a hash of their host suffix, which its rules share; a rule
    for a host reaches only the part with that host. A host with very many
    URLs is split once more by a hash of the URL, with a copy of its rules in
    each split.

    Null URLs and URLs without ``://`` have empty host and path, and no rule
    fits them. Repeated rows are judged alike. Of repeated rules with one host
    and path the smallest verdict counts. Other columns are ignored.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rules = rules.where("host <> ''").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    rules = rules.select(F.concat("host", "path").alias("rule"), reversed_host(F.col("host")).alias("suffix"), F.col("path").alias("rule_path"), "verdict")
    labels = F.split(reversed_host(F.col("host")), r"\.")
    keys = pages.where("host <> ''").select("host", "path").distinct().withColumn("labels", labels)
    keys = keys.select("host", "path", F.explode(F.expr("transform(sequence(1, size(labels)), n -> array_join(slice(labels, 1, n), '.'))")).alias("suffix"))
    splits = F.pmod(F.xxhash64("host", "path"), F.lit(parts)).cast("int")
    known = small_side(rules.select("suffix").distinct())
    urls = keys.join(known, "suffix", "left_semi").select("suffix", splits.alias("split"), F.concat("suffix", F.lit("\0"), "path").alias("key"), F.lit(None).cast("string").alias("rule"), "host", "path")
    bounds = rules.select("suffix", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("split"), F.concat("suffix", F.lit("\0"), "rule_path").alias("key"), "rule", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
    both = urls.unionByName(bounds).withColumn("part", F.xxhash64("suffix", "split"))
    swept = both.repartition("part").sortWithinPartitions("part", "key", F.col("rule").isNull()).select("part", "key", "rule", "host", "path")
    found = swept.mapInArrow(_sweep, "host string, path string, rule string")
    best = found.groupBy("host", "path").agg(F.max_by("rule", F.struct(F.length("rule"), "rule")).alias("rule"))
    out = pages.join(best, ["host", "path"], "left").join(small_side(rules.select("rule", "verdict")), "rule", "left")
    return out.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
