"""URL filtering by rules and by path templates learned per host.

Rules decide the pages they fit. Their verdicts are also labels for the rest: the paths of a host
form a tree of templates in which variable segments become wildcards and branches with
similar shares of blocked pages are merged, and a template whose pages are almost all
blocked is rejected with everything in it, up to the whole host.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import saved

ALLOW, BLOCK = "allow", "block"
KINDS = 5  # branches merge if their block shares fall into the same fifth


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null or without ``://``."""
    at = F.instr(url, F.lit("://"))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does.

    A rule (host, path, verdict) fits its host and all subdomains where the path starts with its own. Rules become one
    expression, so the list should hold hundreds, not millions.
    """
    name = verdict = F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        name = F.when(fits, F.lit(host + path)).otherwise(name)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def path_shape(path: Column) -> Column:
    """The segments of a path, with numbers and long hexadecimal ids as wildcards.

    A file extension or slash at the end makes no difference.
    """
    whole = F.regexp_replace(path, r"^/|/+$|\.[A-Za-z]{1,5}$", "")
    plain = F.regexp_replace(whole, r"(?<![^/])(?=[^/]*[0-9])[0-9a-fA-F-]{8,}(?=/|$)|[0-9]+", "*")
    return F.split(plain, "/")


def templates(shapes: DataFrame, variety: float = 0.5, least: int = 8) -> DataFrame:
    """The ``template`` of every shape of a host: its path with variable segments as wildcards.

    ``shapes`` has ``host``, ``shape`` and counts ``pages``, ``allowed``, ``blocked``. Below a template, segments become one
    wildcard if there are at least ``least`` different ones and pages spread evenly over them: the number of equally large
    segments with the same chance that two pages share one must be more than ``variety`` of their number. This
    stays the same when all page counts grow.

    Templates grow level by level. Where fewer than ``least`` shapes are left below one, nothing can vary any more, so
    their paths are completed at once and a single endless path needs no levels of its own.
    """
    left, finished, level = shapes.withColumn("template", F.lit("")), [], 0
    while True:
        step = F.get("shape", F.lit(level))
        children = (left.groupBy("host", "template", step.alias("step"))
                    .agg(F.sum("pages").alias("pages"), F.count("*").alias("shapes"))
                    .groupBy("host", "template").agg(F.count("*").alias("kinds"), F.sum("shapes").alias("below"), (
                        F.pow(F.sum("pages"), 2) / F.sum(F.pow("pages", 2))).alias("even")))
        varies = (F.col("kinds") >= least) & (F.col("even") > F.col("kinds") * variety)
        rest = F.array_join(F.slice("shape", level + 1, F.size("shape")), "/")
        settled = F.col("below") < least
        tree = saved(left.join(children, ["host", "template"]).select(
            *shapes.columns, (settled | (F.size("shape") == level + 1)).alias("whole"),
            F.concat("template", F.lit("/"), F.when(settled, rest).when(varies, F.lit("*")).otherwise(step))
            .alias("template")), "url-templates")
        finished.append(tree.filter("whole").drop("whole"))
        left, level = tree.filter("NOT whole").drop("whole"), level + 1
        if left.isEmpty():
            return reduce(DataFrame.unionAll, finished)


def with_nodes(tree: DataFrame) -> DataFrame:
    """Add ``nodes``: a ``parent`` and ``node`` number for the host's root and every template down to the shape's own.

    ``leaf`` is the number of the last one. Numbers are hash values, so that long paths need not repeat their text.
    """
    def number(i: Column) -> Column:
        return F.xxhash64(F.call_function("substring_index", "template", F.lit("/"), i))

    # Templates start with a slash, so the first piece is the empty root.
    pieces = F.sequence(F.lit(1), F.length("template") - F.length(F.replace("template", F.lit("/"), F.lit(""))) + 1)
    return tree.withColumn("leaf", F.xxhash64("template")).withColumn("nodes", F.transform(
        pieces, lambda i: F.struct(number(F.greatest(i - 1, F.lit(1))).alias("parent"), number(i).alias("node"))))


def judged_urls(pages: DataFrame, rules: list[tuple[str, str, str]], purity: float = 0.8,
                prior_weight: float = 2.0) -> DataFrame:
    """Allow or block every page.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``template`` and ``verdict``.
    Pages without a rule are blocked if the share of blocked pages reaches ``purity`` in their template or one around it,
    each merged with similar ones beside it. Pages without a
    rule, and ``prior_weight`` more, count there with the share of blocked pages in the whole table, so a few ruled
    pages do not decide over many others. Where nothing around a page has labels, it is allowed.
    A null URL, or one without a host, is allowed.
    """
    host, path = host_and_path(F.col("url"))
    rule, says = first_rule(rules)
    rows = saved(pages.select("page_id", host.alias("host"), path.alias("path"))
                 .select("*", rule.alias("rule"), says.alias("says"), path_shape(F.col("path")).alias("shape")), "urls")
    labelled = [F.sum((F.col("says") == v).cast("bigint")) for v in (ALLOW, BLOCK)]
    shapes = rows.groupBy("host", "shape").agg(F.count("*").alias("pages"), *(
        F.coalesce(n, F.lit(0)).alias(name) for n, name in zip(labelled, ("allowed", "blocked"))))
    tree = with_nodes(templates(shapes))
    average = tree.agg(F.try_divide(F.sum("blocked"), F.sum("pages"))).first()[0] or 0.0

    def share(pages: str, allowed: str, blocked: str) -> Column:
        open_pages = F.col(pages) - F.col(allowed) - F.col(blocked) + prior_weight
        return (F.col(blocked) + average * open_pages) / (F.col(pages) + prior_weight)

    nodes = tree.select("host", "leaf", "pages", "allowed", "blocked", F.inline("nodes"))
    branches = (nodes.groupBy("host", "parent", "node")
                .agg(F.sum("pages").alias("n"), F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
                .withColumn("kind", F.when(F.col("a") + F.col("b") > 0, F.floor(share("n", "a", "b") * KINDS)).otherwise(-1)))
    merged = branches.groupBy("host", "parent", "kind").agg(
        F.sum("n").alias("all_n"), F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    poor = (F.col("all_a") + F.col("all_b") > 0) & (share("all_n", "all_a", "all_b") >= purity)
    rejected = branches.join(merged.filter(poor), ["host", "parent", "kind"]).select("host", "parent", "node")
    inside = nodes.join(rejected, ["host", "parent", "node"]).select(
        "host", "leaf", F.lit(BLOCK).alias("learned")).distinct()
    known = saved(tree.join(inside, ["host", "leaf"], "left").select(
        "host", "shape", "template", F.coalesce("learned", F.lit(ALLOW)).alias("learned")), "url-verdicts")
    return rows.join(known, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", "template",
        F.when(F.col("host") == "", ALLOW).otherwise(F.coalesce("says", "learned")).alias("verdict"))
