"""URL filters from fixed rules and, where no rule fits, from templates of labelled urls.

Rules come first: a rule names a host (with all its subdomains) and the start of a path, and
the longest fitting rule decides. The urls that rules decide are the labels of the rest.

For every host, urls form a tree of path segments. Segments that look like identifiers
(numbers, dates, long hexadecimal strings) become wildcards. Then, level by level, branches
whose share of blocked labels doesn't differ significantly from that of all branches beside
them merge into one wildcard; branches that differ keep their own name. Branches without labels join
the wildcard too. A template is rejected when its blocked share, smoothed towards the share of
all labels, reaches ``purity``. Every url of a branch without labels counts as half blocked there,
so a few unknown urls among many blocked ones are blocked and a mostly unknown host is spared.

Urls that are null or have no ``://`` have an empty host and path, fit no rule and are allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.session import materialize

# Verdict, host and path start of each rule.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
LEVELS = ["s1", "s2", "s3"]  # path segments with a level of their own; deeper ones share "**"
_VARIABLE = r"^(?=.*[0-9])([0-9a-f-]{8,}|[0-9._-]+|.*[0-9]{3,}.*)$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url, both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _by_rule(host: Column, path: Column, rules) -> Column:
    """The longest fitting rule, as (rule, verdict)."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _merged(nodes: DataFrame, level: int, significance: float) -> DataFrame:
    """Rename branches of one level to ``*`` where their labels are like their neighbours'."""
    above, here = ["host", *LEVELS[:level]], LEVELS[level]
    branches = (nodes.where((F.col("labelled") > 0) & (F.col(here) != ""))
                .groupBy(*above, here)
                .agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b")))
    around = branches.groupBy(*above).agg(F.sum("l").alias("all_l"), F.sum("b").alias("all_b"))
    share = F.col("all_b") / F.col("all_l")
    # One more label of each kind keeps few labels from looking certain.
    spread = F.sqrt((F.col("all_b") + 1) * (F.col("all_l") - F.col("all_b") + 1)
                    / F.pow(F.col("all_l") + 2, F.lit(2)) / F.col("l"))
    own = (branches.join(around, above)
           .where(F.abs(F.col("b") / F.col("l") - share) > significance * spread)
           .select(*above, here, F.lit(True).alias("own")))
    name = F.when((F.col(here) != "") & F.col("own").isNull(), "*").otherwise(F.col(here))
    unknown = F.when((F.col(here) != "") & F.col("labelled_branch").isNull(), F.col("urls"))
    known = branches.select(*above, here, F.lit(True).alias("labelled_branch"))
    return (nodes.join(known, [*above, here], "left").join(own, [*above, here], "left")
            .withColumn("unknown", F.coalesce(unknown, "unknown"))
            .withColumn(here, name).drop("own", "labelled_branch"))


def judge_urls(pages: DataFrame, rules=RULES, purity: float = 0.8, smoothing: float = 4.0,
               significance: float = 1.96) -> DataFrame:
    """page_id, host, path, the rule that fits (or null) and the verdict of every url."""
    host, path = host_and_path("url")
    urls = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("decided", _by_rule(F.col("host"), F.col("path"), rules)))
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.when(s.rlike(_VARIABLE), "*").otherwise(s))
    shapes = (urls.withColumn("segments", segments)
              .withColumns({s: F.coalesce(F.get("segments", F.lit(i)), F.lit(""))
                            for i, s in enumerate(LEVELS)})
              .withColumn(LEVELS[-1], F.when(F.size("segments") > len(LEVELS), "**")
                          .otherwise(F.col(LEVELS[-1]))).drop("segments"))
    block = F.when(F.col("decided.verdict") == "block", 1).otherwise(0)
    nodes = (shapes.groupBy("host", *LEVELS)
             .agg(F.count("decided").alias("labelled"), F.sum(block).alias("blocked"),
                  F.count("*").alias("urls"), F.lit(0).cast("long").alias("unknown"))
             .withColumns({f"old_{s}": F.col(s) for s in LEVELS}))
    # Every level reads the nodes several times, so they are stored in between.
    nodes = reduce(lambda n, level: materialize(_merged(n, level, significance)),
                   range(len(LEVELS)), materialize(nodes))
    templates = (nodes.groupBy("host", *LEVELS)
                 .agg(F.sum("labelled").alias("l"), F.sum("blocked").alias("b"),
                      F.sum("unknown").alias("u")))
    total = nodes.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("share"))
    rejected = (templates.where("l > 0").crossJoin(F.broadcast(total))  # one row
                .where((F.col("b") + smoothing * F.col("share") + F.col("u") / 2)
                       / (F.col("l") + smoothing + F.col("u")) >= purity).select("host", *LEVELS))
    names = {f"old_{s}": s for s in LEVELS}
    shapes_rejected = (nodes.join(rejected, ["host", *LEVELS], "left_semi")
                       .select("host", *(F.col(old).alias(s) for old, s in names.items()),
                               F.lit("block").alias("by_template")))
    return (shapes.join(shapes_rejected, ["host", *LEVELS], "left")
            .select("page_id", "host", "path", "decided.rule",
                    F.coalesce("decided.verdict", "by_template", F.lit("allow")).alias("verdict")))
