"""URL filters: pattern rules fetched by their rarest literal token.

A rule is a pattern over ``host/path``.  It starts at a host label (so
``example.org/`` also fits subdomains), ends open, and may hold ``*`` for any
run of characters.  Host word rules fit hosts that hold whole words anywhere,
between hyphens too.  Each rule is indexed under one word that every matching URL
must contain, the one that fewest rules share.  The words of a URL fetch the
candidate rules, and only those run their regular expression.  All of it is one
projection over the URLs, without a join.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faqforge.llm.expressions import LookupIndex, let, lower_ascii


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for URLs that fit ``pattern``."""

    pattern: str
    verdict: str

    @property
    def is_site_rule(self) -> bool:
        """Rules for a named site outrank rules with wildcards."""
        return "*" not in self.pattern

    @property
    def regex(self) -> str:
        start = "" if self.pattern.startswith("*") else r"^(?:[^/]*\.)?"
        return start + "[^\n]*".join(re.escape(part) for part in self.pattern.lstrip("*").split("*"))

    @property
    def literals(self) -> list[str]:
        """Words that a fitting URL holds whole: not cut by a wildcard or by the open end."""
        found = re.finditer(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*]|$)", self.pattern.lower())
        return [m[0] for m in found]


@dataclass(frozen=True)
class HostWordRule(UrlRule):
    """``verdict`` for hosts that hold the words of ``pattern`` whole and in a row, split at dots and hyphens.

    Hosts that hold one of the phrases ``unless`` in the same way don't fit.
    """

    unless: tuple[str, ...] = ()

    @property
    def is_site_rule(self) -> bool:
        return False

    @property
    def regex(self) -> str:
        held = lambda *phrases: (r"(?:[^/]*[^a-z0-9/])?(?:" + "|".join(p.replace("-", "[.-]") for p in phrases) + ")(?![a-z0-9])")
        return "^" + (f"(?!{held(*self.unless)})" if self.unless else "") + held(self.pattern)

    @property
    def literals(self) -> list[str]:
        return self.pattern.split("-")


SITE_RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)
# Pages that hold no prose worth training on, or come from hosts known for spam.
PAGE_RULES = tuple(UrlRule(p, "block") for p in (
    "*spam-farm.", "*link-farm.", "*.casino.", "*/casino/", "*/porn/", "*.porn.", "*/xxx/", "*/viagra/",
    "*/login/", "*/signup/", "*/register/", "*/cart/", "*/checkout/", "*/wp-admin/", "*/wp-login.", "*/cgi-bin/",
    "*/search/", "*/tag/", "*/feed/", "*/print/",
))
# Words that name what a host offers: gambling, pills, adult content, advertising and tracking.
_HARMLESS = {
    "adult": ("adult-education", "adult-learning", "adult-learners", "adult-literacy", "adult-care", "adult-social-care", "young-adult"),
    "sex": ("sex-education", "sex-ed", "sex-health"),
    "slots": ("time-slots",),
}
HOST_WORD_RULES = tuple(HostWordRule(w, "block", _HARMLESS.get(w, ())) for w in (
    "casino", "casinos", "gambling", "betting", "bet", "bets", "sportsbook", "poker", "roulette", "blackjack", "jackpot", "slots",
    "pill", "pills", "viagra", "cialis", "levitra", "xanax", "tramadol",
    "adult", "adults-only", "porn", "porno", "sex", "xxx", "nsfw", "hentai", "escorts", "camgirls",
    "ads", "adserver", "adservice", "adsystem", "adtrack", "adtracker", "adtracking", "adclick", "doubleclick", "popunder",
    "ad-server", "ad-service", "ad-track", "ad-tracker", "ad-tracking", "ad-click", "ad-clicks",
))


def _index(rules: tuple[UrlRule, ...]) -> LookupIndex:
    """Index of ``rules`` by rarest literal; rules without one stand under the empty word, which every URL has."""
    shared = Counter(word for rule in rules for word in set(rule.literals))
    entries = []
    for order, rule in enumerate(rules):
        word = min(rule.literals, key=lambda x: (shared[x], -len(x), x), default="")
        # Sorting by rank puts the winner first: site rules, then the longest pattern, then list order.
        rank = (0 if rule.is_site_rule else 10**9) + (10**4 - len(rule.pattern)) * 10**4 + order
        entries.append((word, {"rank": rank, "pattern": rule.pattern, "regex": rule.regex, "verdict": rule.verdict,
                               "site": rule.is_site_rule}))
    return LookupIndex(entries, "rank bigint, pattern string, regex string, verdict string, site boolean")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null URL or one without ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return lower_ascii(part(r"^(?s:.*?)://([^/?#]*)")), part(r"^(?s:.*?)://[^/?#]*([^?#]*)")


def filter_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + PAGE_RULES + HOST_WORD_RULES) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): host, path, deciding site rule and verdict.

    ``rule`` is the site rule that decided, ``pattern`` the rule of either kind.
    URLs that fit no rule, null ones included, are allowed.
    """
    index = _index(rules)
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))

    def best(target: Column) -> Column:
        tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(target), "[^a-z0-9]+")))
        candidates = F.flatten(F.transform(tokens, index.find))
        return F.array_min(F.filter(candidates, lambda rule: F.rlike(target, rule["regex"])))

    hit = let(F.concat("host", "path"), best)
    return parts.select("page_id", "host", "path", hit.alias("hit")).select(
        "page_id", "host", "path", F.when(F.col("hit.site"), F.col("hit.pattern")).alias("rule"),
        F.coalesce("hit.verdict", F.lit("allow")).alias("verdict"), F.col("hit.pattern").alias("pattern"))
