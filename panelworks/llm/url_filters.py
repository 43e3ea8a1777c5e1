"""Allow and block rules for URLs, found by their rarest literal token.

A rule is ``host/path``: it fits the host, all its subdomains and every path that starts
with the rule's path; ``*`` stands for any run of characters in the path. Each rule is
listed under the one of its tokens that fewest URLs hold. A URL fetches the rules listed
under its own tokens, and only those run their regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.frames import packed

#: Letters and digits with another character after them, so that a prefix never ends inside one.
CLOSED_TOKEN = r"(?<![A-Za-z0-9*])([A-Za-z0-9]+)(?=[^A-Za-z0-9*])"
TOKEN = r"([A-Za-z0-9]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _compiled(rules: DataFrame) -> DataFrame:
    """One row per rule with its regular expression and its literal tokens ('' where it has none)."""
    text = F.when(F.instr("rule", "/") > 0, F.col("rule")).otherwise(F.concat("rule", F.lit("/")))
    host = F.translate(F.substring_index(text, "/", 1), UPPER, LOWER)
    path = F.expr("substring(_text, instr(_text, '/'))")
    quoted = lambda c: F.regexp_replace(c, r"([^A-Za-z0-9/])", r"\\$1")
    return (rules.where(F.col("rule").isNotNull()).withColumn("_text", text).withColumn("_text", F.concat(host, path))
            .withColumn("_regex", F.concat(
                F.lit(r"(?s)\A(?:[^/]*\.)?"), F.regexp_replace(quoted(F.col("_text")), r"\\\*", ".*")))
            .withColumn("_tokens", F.array_distinct(F.regexp_extract_all("_text", F.lit(CLOSED_TOKEN), F.lit(1))))
            .withColumn("_tokens", F.when(F.size("_tokens") == 0, F.array(F.lit(""))).otherwise(F.col("_tokens"))))


def judge(urls: DataFrame, rules: DataFrame, host: str = "host", path: str = "path",
          otherwise: str = "allow") -> DataFrame:
    """Add ``rule`` and ``verdict`` to ``urls``.

    ``rules`` has ``rule`` and ``action``. The longest fitting rule decides; of equally long
    ones the first in alphabetical order, then ``allow`` before ``block``. Without a fitting
    rule, ``rule`` is NULL and the verdict is ``otherwise``. Each different (host, path) is judged
    once. The rule table is joined, not broadcast by hint, so block lists may be of any size.
    NULL hosts or paths fit no rule, as do empty ones. Columns named ``rule`` or ``verdict`` are replaced.
    """
    ways = urls.select(F.col(host).alias("_host"), F.col(path).alias("_path")).distinct()
    ways = ways.where(F.col("_host").isNotNull() & F.col("_path").isNotNull() & (F.col("_host") != ""))
    tokens = F.array_distinct(F.concat(
        F.regexp_extract_all(F.concat_ws("/", "_host", "_path"), F.lit(TOKEN), F.lit(1)), F.array(F.lit(""))))
    listed = ways.withColumn("_token", F.explode(tokens))

    compiled = _compiled(rules)
    by_token = compiled.select("rule", "action", "_regex", "_text", F.explode("_tokens").alias("_token"))
    held = (listed.join(by_token.select("_token").distinct(), "_token").groupBy("_token")
            .agg(F.count("*").alias("_urls")))
    index = (by_token.join(held, "_token", "left")
             .groupBy("rule", "action", "_regex", "_text")
             .agg(F.min(F.struct(F.coalesce("_urls", F.lit(0)).alias("_urls"), "_token"))["_token"].alias("_token")))

    order = F.struct((-F.length("_text")).alias("_length"), "_text", "action", "rule")
    fitting = (listed.join(index, "_token").where(F.expr("rlike(concat(_host, _path), _regex)"))
               .groupBy("_host", "_path").agg(F.min(order).alias("_best")))
    return (packed(urls, ["rule", "verdict"], _h=F.col(host), _p=F.col(path))
            .join(fitting, (F.col("_h") == F.col("_host")) & (F.col("_p") == F.col("_path")), "left")
            .select("row.*", F.col("_best.rule").alias("rule"),
                    F.coalesce(F.col("_best.action"), F.lit(otherwise)).alias("verdict")))
