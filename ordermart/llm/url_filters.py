"""Verdicts on page addresses from site rules and address patterns.

A site rule is a host with a path, such as ``example.net/en/``.  It covers the
host and all its subdomains, for paths that start with the rule's.  A pattern is
looked for anywhere in host and path, in any case: ``*`` stands for any
characters, and ``^`` for the start, the end, or one character other than ASCII
letters and digits.

Every rule becomes a regular expression, filed under the rarest of the words that
an address must hold to match it.  An address is cut into words, these fetch the
rules filed under them, and only those expressions run.  All steps are built-in
Spark functions.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Addresses that hold little prose worth training on.
PATTERNS = {
    "^ads^": "block",
    "^adserver^": "block",
    "^adult^": "block",
    "^bets^": "block",
    "^betting^": "block",
    "^casino^": "block",
    "^escorts^": "block",
    "^pills^": "block",
    "^poker^": "block",
    "^porn^": "block",
    "^slots^": "block",
    "^spam^": "block",
    "^viagra^": "block",
    "^xxx^": "block",
    "/cart/": "block",
    "/checkout/": "block",
    "/login^": "block",
    "/wp-login.php": "block",
    "^responsible-gambling^": "allow",
    "^sex-education^": "allow",
}

_SITE_START = r"\A(?:[^/]*\.)?"
_WORD = "[a-z0-9]+"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _site_expression(rule: str) -> str:
    host, slash, path = rule.partition("/")
    return _SITE_START + re.escape(host.lower() + slash + path) + ("" if slash else r"(?:/|\z)")


def _pattern_expression(pattern: str) -> str:
    signs = {"*": ".*", "^": r"(?:\A|\z|[^a-z0-9])"}
    return "(?si)" + "".join([signs.get(c) or re.escape(c) for c in pattern])


def _whole_words(text: str) -> list[str]:
    """Words that any match holds whole: those with a separator on both sides."""
    return re.findall(rf"(?<=[^a-z0-9*]){_WORD}(?=[^a-z0-9*])", text.lower())


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path of an address; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return _lower(F.regexp_extract(rest, r"\A[^/?#]*", 0)), F.regexp_extract(rest, r"\A[^/?#]*(/[^?#]*)", 1)


def _rows(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A small table from plain values, without leaving the JVM."""
    return df.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def judge_addresses(pages: DataFrame, sites: Mapping[str, str], patterns: Mapping[str, str] = PATTERNS,
                    key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, host, path, rule, verdict and pattern of every page.

    ``sites`` and ``patterns`` map rules to verdicts.  The longest site rule that
    fits decides and is returned as ``rule``.  Without one, the longest pattern
    found decides, returned as ``pattern``; without that, the verdict is ``allow``.
    Of rules of one length, the last in text order counts.  A null address, or
    one without ``://``, has an empty host and path.  One row per input row,
    whatever repeats; other columns are left out.
    """
    ranked = [(p, patterns[p], None, p, _pattern_expression(p), _whole_words(p))
              for p in sorted(patterns, key=lambda p: (len(p), p))]
    ranked += [(s, sites[s], s, None, _site_expression(s), _whole_words(f"/{s}" if "/" in s else f"/{s}/"))
               for s in sorted(sites, key=lambda s: (len(s), s))]
    host, path = address_parts(F.col(url))
    address = F.concat(host, path)
    found = F.array_distinct(F.regexp_extract_all(_lower(address), F.lit(_WORD), 0))

    words = _rows(pages, [{"word": w} for w in sorted({w for r in ranked for w in r[-1]})], "word string")
    counts = dict(pages.select(F.explode(found).alias("word")).join(words, "word").groupBy("word").count().collect())
    index: dict[str, list[dict]] = {}
    for place, (*_, expression, known) in enumerate(ranked):
        # A rule without a whole word is filed under "", which every address looks up.
        rarest = min(known, key=lambda w: (counts.get(w, 0), w), default="")
        index.setdefault(rarest, []).append({"place": place, "expression": expression})
    index = _rows(pages, [{"word": w, "rules": r} for w, r in index.items()],
                  "word string, rules array<struct<place int, expression string>>")
    verdicts = _rows(pages, [{"place": i, "rule": r[2], "verdict": r[1], "pattern": r[3]} for i, r in enumerate(ranked)],
                     "place int, rule string, verdict string, pattern string")

    # Repeated rows are counted per task, so that they neither merge nor gather in one place.
    looked_up = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.spark_partition_id().alias("part"),
                             address.alias("address"),
                             F.explode(F.concat(F.array(F.lit("")), found)).alias("word")).join(index, "word", "left")
    fitting = F.filter("rules", lambda r: F.rlike("address", r["expression"]))
    judged = looked_up.withColumn("place", F.array_max(F.transform(fitting, lambda r: r["place"]))) \
        .groupBy("page", "url", "part").agg(F.max("place").alias("place"), F.count_if(F.col("word") == "").alias("copies")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .join(verdicts, "place", "left")
    host, path = address_parts(F.col("url"))
    return judged.select(F.col("page").alias(key), host.alias("host"), path.alias("path"), "rule",
                         F.coalesce("verdict", F.lit("allow")).alias("verdict"), "pattern")
