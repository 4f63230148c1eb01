"""Block and allow lists for page addresses.

Rules are patterns over `host/path`. Each rule is filed under the rarest of the
literal tokens that every matching address must hold; an address looks up its
own tokens and runs the regular expressions of the rules found there, and no
others. One pass over the table, without a shuffle, judges every address.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasight.llm.common import read

TOKEN = r"[0-9a-z]+"

#: A rule set travels to every worker, so its text may hold this many characters.
MAX_RULE_CHARS = 64_000_000


@dataclass(frozen=True)
class Rule:
    """`text` names the rule, `regex` must match somewhere in `host/path`,
    `tokens` are whole tokens that every match holds (none: the rule runs on
    every address). Of the matching rules the highest `rank` decides, then the
    longest text, then the text that sorts first."""

    text: str
    action: str
    regex: str
    tokens: tuple[str, ...]
    rank: int = 0


def site_rule(text: str, action: str) -> Rule:
    """A rule `host/path`: fits the host and its subdomains where the address's
    path starts with the rule's path."""
    host, slash, path = text.partition("/")
    whole = re.findall(TOKEN, host.lower())
    # a path's last token may go on in the address unless a separator ends it
    whole += re.findall(rf"(?<![0-9a-z]){TOKEN}(?=[^0-9a-z])", slash + path)
    return Rule(text, action, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole), rank=1)


def host_word_rule(word: str, action: str) -> Rule:
    """A rule that fits hosts with `word` as a whole token in any label."""
    return Rule(word, action, rf"^(?:[^/]*[^0-9a-z/])?{re.escape(word)}(?![0-9a-z])", tuple(re.findall(TOKEN, word)))


#: Sites with a decision of their own.
SITE_RULES = (
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
)

#: Host words of gambling, adult, pharmacy, spam and advertising sites.
HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx")

DEFAULT_RULES = SITE_RULES + tuple(host_word_rule(w, "block") for w in HOST_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty when it is
    null or has no `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def token_frequencies(address: DataFrame, column: str, tokens: set[str]) -> dict[str, int]:
    """In how many rows of `address` each of the given tokens occurs. What
    reaches the driver is one number per token of the rule set."""
    if not tokens:
        return {}
    wanted = address.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    found = address.select(F.explode(F.array_distinct(F.regexp_extract_all(column, F.lit(f"({TOKEN})")))).alias("token"))
    return {r["token"]: r["count"] for r in found.join(F.broadcast(wanted), "token").groupBy("token").count().collect()}


class RuleIndex:
    """Rules by their rarest token."""

    def __init__(self, rules: Sequence[Rule], frequency: dict[str, int]):
        self.anywhere: list[Rule] = []
        self.by_token: dict[str, list[Rule]] = {}
        for rule in rules:
            if rule.tokens:
                rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), -len(t), t))
                self.by_token.setdefault(rarest, []).append(rule)
            else:
                self.anywhere.append(rule)

    def best(self, address: str) -> Rule | None:
        """The rule that decides `address`, if any fits."""
        candidates = list(self.anywhere)
        for token in set(re.findall(TOKEN, address)):
            candidates += self.by_token.get(token, ())
        fitting = [r for r in candidates if re.search(r.regex, address)]
        return min(fitting, key=lambda r: (-r.rank, -len(r.text), r.text), default=None)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """`pages` (page_id, url) with host, path, the deciding site rule, the
    verdict (`default` where no rule fits) and the deciding pattern of any kind.

    Null and malformed addresses have an empty host and path and meet no rule.
    Repeated rows are judged one by one; other columns are not looked at.
    """
    if sum(len(r.text) + len(r.regex) for r in rules) > MAX_RULE_CHARS:
        raise ValueError(f"the rules hold more than {MAX_RULE_CHARS} characters; judge the pages in several rule sets")
    host, path = host_and_path(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    index = RuleIndex(rules, token_frequencies(parted.select(address.alias("a")), "a", {t for r in rules for t in r.tokens}))

    @F.pandas_udf("rule string, verdict string, pattern string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [index.best(a) for a in batch]
            yield pd.DataFrame(
                {
                    "rule": [r.text if r and r.rank else None for r in best],
                    "verdict": [r.action if r else default for r in best],
                    "pattern": [r.text if r else None for r in best],
                },
                dtype=object,
            )

    return parted.withColumn("j", judge(address)).select("page_id", "host", "path", "j.*")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(read(spark, data_dir, "pages"))
