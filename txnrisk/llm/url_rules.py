"""Block and allow rules for web addresses, carried over to their aliases.

Redirects and canonical links make addresses stand for the same page. An address without a rule
of its own takes the decision of the group of addresses it is linked to.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components


class Rule(NamedTuple):
    """Fits `host`, its subdomains, and paths that begin with `path`."""

    verdict: str
    host: str
    path: str


# Verdict, host and start of the path.
RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Tags must end before the next one begins, so that unclosed ones are passed over in one go.
CANONICAL = r"(?is)<link\b(?=[^<>]*+>)[^<>]*\brel\s*+=\s*+[\"']?canonical\b[^<>]*+>"
REFRESH = r"(?is)<meta\b(?=[^<>]*+>)[^<>]*\bhttp-equiv\s*+=\s*+[\"']?refresh\b[^<>]*+>"
BASE = r"(?is)<base\b(?=[^<>]*+>)[^<>]*\bhref\s*+=\s*+[\"']?\s*+([^\"'\s>]+)"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def query_of(url: Column) -> Column:
    """The query with its question mark, or empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 3), F.lit(""))


def resolved(to: Column, url: Column) -> Column:
    """The whole address that a link `to` on the page `url` leads to."""
    path, rest = F.regexp_extract(to, r"^[^?#]*", 0), F.regexp_extract(to, r"(?s)^[^?#]*(.*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)", 1))
    steps = F.split(F.regexp_replace(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path)), r"(/\.\.?)$", "$1/"), "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, s: F.when(s == "..", up(done)).when(s == ".", done).otherwise(F.concat(done, F.array(s)))
    there = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")
    same = F.concat(path_of(url), F.when(rest.startswith("?"), rest).otherwise(query_of(url)))
    local = F.concat(F.lit("http://"), host_of(url), F.when(path == "", same).otherwise(F.concat(there, rest)))
    return F.when(to.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:"), to).when(to.startswith("//"), F.concat(F.lit("http:"), to)).otherwise(local)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; allow wins between equals."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) addresses joined by a page's canonical link or its redirect.

    Links are read as browsers do: relative ones start from the page's address, or from its base
    element. Links to anything but `scheme://` addresses are left out, and so are pages without one.
    """
    tags = F.array(F.regexp_extract("html", CANONICAL, 0), F.regexp_extract("html", REFRESH, 0))
    linked = pages.where(F.col("url").contains("://") & F.col("html").isNotNull())
    tag = linked.select("url", F.regexp_extract("html", BASE, 1).alias("base"), F.explode(tags).alias("tag")).where("tag != ''")
    plain = lambda c: F.regexp_replace(c, r"(?i)&(amp|#38|#x26);", "&")
    to = F.regexp_extract("tag", r"(?is)\b(?:href|url)\s*+=\s*+[\"']?\s*+([^\"'\s>]+)", 1)
    links = tag.select("url", resolved(plain("base"), F.col("url")).alias("base"), plain(to).alias("to")).where("to != ''")
    return links.select(F.col("url").alias("source"), resolved(F.col("to"), F.col("base")).alias("target")).where(
        F.col("target").rlike("^[^/?#]+://")
    )


def judge(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`pages` (url, ...) with host, path, rule and verdict, from links (source, target).

    An address is its host, path and query; scheme and fragment do not tell pages apart. Its own
    longest rule decides, whatever the query. Without one, it is allowed if a linked address has an allow rule, else
    blocked if one has a block rule, else allowed. A null url, or one without `://`, has empty
    host and path, no rule and no aliases. Columns of those four names in `pages` are replaced.
    An empty table gives an empty result.
    """
    whole = lambda c: F.concat(host_of(c), F.lit(" "), path_of(c), query_of(c))
    node = lambda c: F.when(F.col(c).contains("://"), whole(F.col(c)))
    groups = connected_components(links.select(node("source").alias("src"), node("target").alias("dst")))
    parts = F.split("node", " ", 2)
    judged = groups.select("node", "component", matching_rule(parts[0], F.substring_index(parts[1], "?", 1), rules)["verdict"].alias("by_rule"))
    shared = judged.groupBy("component").agg(F.min("by_rule").alias("shared")).where("shared is not null")
    aliases = judged.join(shared, "component").select("node", "shared")
    # The page's own columns travel in a struct, so that their names can't clash.
    url, found = F.col("url"), ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in found]
    rows = pages.select(F.struct(*kept).alias("page"), host_of(url).alias("host"), path_of(url).alias("path"), node("url").alias("at"))
    own = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(own["verdict"], "shared", F.lit("allow")).alias("verdict")
    judged = rows.join(aliases, F.col("at") == F.col("node"), "left")
    return judged.select("page.*", "host", "path", own["rule"].alias("rule"), verdict)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every address of the `pages` table, with its links taken from the html."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge(pages.select("page_id", "url"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict")
