"""Judges web addresses by rules, and by the words of their host and path.

Host names run words together.  A unigram model splits each name into its most
likely words (Viterbi search), and a multinomial naive Bayes model scores these
words and those of the path.  Both models are trained from labelled names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names to keep out of a corpus, and ordinary ones, with their words apart.
BLOCKED_NAMES = """
adult-x adult-video free-adult-cams xxx-tube sexy-dating hot-singles-dating live-sex-cams porn-movies nude-pics
casino-win online-casino royal-casino-bonus poker-bets free-bets sports-betting best-bet-odds slots-jackpot lucky-slots
win-lottery-prize free-prize-winner cheap-pills buy-viagra-online discount-pharmacy-pills diet-pills weight-loss-pills
payday-loans fast-cash-loan easy-credit-loans get-rich-quick replica-watches cheap-replica-bags crack-serial-keygen
warez-torrent ads-track click-track ad-tracker popup-ads banner-ads-click clickbait-farm spam-farm link-farm seo-links
spam-mail buy-followers fake-likes cheap-essay-writing free-crypto-giveaway double-bitcoin malware-download phishing-login
"""
ORDINARY_NAMES = """
daily-news city-times evening-post world-report local-weather science-journal open-library public-archive history-museum
garden-club cooking-recipes family-kitchen travel-guide mountain-hiking river-fishing organic-farm dairy-farm sea-port
art-gallery music-school film-review book-store free-software open-source-code data-tools web-design photo-album
health-clinic dental-care children-hospital medical-research patient-help city-council state-government law-office
tax-help bank-service insurance-office real-estate car-repair train-times bus-station bike-shop sports-club football-league
chess-club running-track race-track language-course math-lessons university-college student-union teacher-forum job-board
small-business craft-market flower-shop coffee-house tea-room hotel-garden blog-post article-index about-us contact search
category product support download video online live best hot get buy cheap win
"""
#: (verdict, rule): a host and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Parts of an address that say nothing about its content.
_PLAIN = {"www", "m", "en", "de", "fr", "es", "com", "net", "org", "example", "html", "htm", "http", "https"}


class NameModel:
    """``names``: (name, blocked) with the words of a name apart."""

    def __init__(self, names: list[tuple[str, bool]], prior: float = 0.25, smoothing: float = 0.5):
        words = {kind: Counter(w for name, blocked in names if blocked is kind for w in re.findall("[a-z]+", name)) for kind in (True, False)}
        both = words[True] + words[False]
        total = sum(both.values())
        self.costs = {w: -math.log(n / (total + len(both))) for w, n in both.items()}
        self.longest = max(map(len, both))
        chance = lambda kind, w: (words[kind][w] + smoothing) / (sum(words[kind].values()) + smoothing * len(both))
        self.odds = {w: math.log(chance(True, w) / chance(False, w)) for w in both}
        self.prior = math.log(prior / (1 - prior))

    def split(self, name: str) -> list[str]:
        """The likeliest words of a name in lower-case letters.  A stretch of
        unknown letters is one word that costs more with its length."""
        best: list[tuple[float, int, bool]] = [(0.0, 0, True)]
        for end in range(1, len(name) + 1):
            # An unknown stretch costs as much to open as a rare word, and 2.5 for each letter.
            ways = [(best[end - 1][0] + 2.5 + (8.0 if best[end - 1][2] else 0.0), end - 1, False)]
            ways += [(best[a][0] + self.costs[w], a, True) for a in range(max(0, end - self.longest), end) if (w := name[a:end]) in self.costs]
            best.append(min(ways))
        words, end = [], len(name)
        while end:
            start, known = best[end][1], best[end][2]
            while not known and start and not best[start][2]:
                start = best[start][1]
            words.append(name[start:end])
            end = start
        return words[::-1]

    def score(self, host: str, path: str) -> float:
        """Log odds that the address should be blocked."""
        names = [n for n in re.findall("[a-z]+", f"{host} {path.lower()}") if n not in _PLAIN]
        return self.prior + sum(self.odds.get(w, 0.0) for n in names for w in self.split(n))


@lru_cache(maxsize=4)
def _trained(names: tuple[tuple[str, bool], ...] | None) -> NameModel:
    return NameModel(list(names) if names else [*((n, True) for n in BLOCKED_NAMES.split()), *((n, False) for n in ORDINARY_NAMES.split())])


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def filter_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple[tuple[str, str], ...] = RULES, names: list[tuple[str, bool]] | None = None
) -> DataFrame:
    """(id, host, path, rule, verdict, score) for every row.

    The host stands between the first ``://`` and the next ``/``, ``?``, ``#``
    or the end, in lower case; the path goes on to ``?``, ``#`` or the end.  Both
    are empty for a null address or one without ``://``.  The longest rule that
    fits the host or a domain above it, and the start of the path, decides; else
    the sign of ``score``, the log odds of the words, does."""
    key = tuple(names) if names else None

    @F.pandas_udf("double")
    def score(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        model, seen = _trained(key), {}
        return pd.Series([seen[x] if x in seen else seen.setdefault(x, model.score(*x)) for x in zip(hosts, paths, strict=True)], dtype="float64")

    lower = F.translate(F.regexp_extract(url_col, r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url_col, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    parts = pages.select(F.col(id_col).alias("id"), F.coalesce(lower, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    judged = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("score", score("host", "path"))
    verdict = F.coalesce(F.col("found.verdict"), F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")
