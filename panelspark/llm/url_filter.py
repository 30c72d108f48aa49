"""URL filter lists: each rule is indexed by its rarest literal token, so that a URL
runs the regular expressions of only those rules that share a token with it.

Rule syntax: ``||`` at the start anchors the rule at the start of the host or of any
parent domain, ``*`` stands for any text, ``^`` for the start, the end or one character
other than a letter or digit (A-Z, a-z, 0-9), ``|`` at the end for the end, everything else
is literal. Rules are matched against host and path joined.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = r"[A-Za-z0-9]+"


class Rule(NamedTuple):
    """``site`` rules name a host and the start of a path; the longest that fits decides.
    The others are judged only where no site rule fits: one fitting block rule blocks."""

    action: str
    pattern: str
    site: bool = False


#: The site list, as action and host with path
SITES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Path and host patterns of unwanted pages: spam, adverts, trackers, logins, carts and feeds
PATTERNS = ("^casino^", "^poker^", "^bets^", "^betting^", "^pills^", "^viagra^", "^porn^", "^xxx^", "^adult^", "^spam^",
            "^ads^", "^adserver^", "^track^", "^tracker^", "^doubleclick^",
            # as a folder, a file or the last part; ^ would also block articles such as /feed-the-birds
            *(f"/{page}{end}" for page in ("login", "signin", "logout", "cart", "checkout", "wp-admin", "feed") for end in "/.;|"),
            "/wp-login.php", "/cgi-bin/", "/rss.xml", "/sitemap.xml", "/banner*/click/")

RULES = tuple(Rule(a, f"||{p}", True) for a, p in SITES) + tuple(Rule("block", p) for p in PATTERNS)


def expression(pattern: str) -> re.Pattern:
    """The regular expression of a rule, to be used with ``match``."""
    body = pattern.removeprefix("||")
    special = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|(?<![A-Za-z0-9])(?=[A-Za-z0-9])|\Z)"}
    text = "".join(special.get(c) or re.escape(c) for c in body.removesuffix("|")) + (r"\Z" if body.endswith("|") else "")
    return re.compile((r"(?:[^/]*\.)?" if body != pattern else ".*") + text, re.S)


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that every text fitting the rule holds as whole tokens."""
    body = pattern.removeprefix("||")
    closed = (lambda i: i == 0 and body != pattern or i > 0 and body[i - 1] != "*" and not body[i - 1].isalnum(),
              lambda i: i < len(body) and body[i] != "*" and not body[i].isalnum())
    return [m[0] for m in re.finditer(TOKEN, body) if closed[0](m.start()) and closed[1](m.end())]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    return "".join(c.lower() if c.isascii() else c for c in host), path


def token_counts(urls: DataFrame, url_col: str, tokens: Iterable[str]) -> dict[str, int]:
    """How many URLs hold each of the given tokens: one row per token reaches the driver."""
    wanted = F.array(*[F.lit(t) for t in sorted(set(tokens))])
    found = F.regexp_extract_all(F.lower(F.col(url_col)), F.lit(f"({TOKEN})"))
    rows = (urls.select(F.explode(F.array_intersect(found, F.transform(wanted, F.lower))).alias("token"))
            .groupBy("token").count())
    return {r["token"]: r["count"] for r in rows.collect()}


def judge_urls(pages: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows with columns ``host``, ``path``, ``rule`` and ``verdict`` (block or allow).

    ``rule`` is the site rule that decides, without its anchor, else null. URLs that
    fit no rule are allowed, null URLs and those without ``://`` too. Existing columns
    of those four names are replaced.
    """
    tokens = {r: literal_tokens(r.pattern) for r in rules}
    counts = token_counts(pages, url_col, (t for ts in tokens.values() for t in ts)) if any(tokens.values()) else {}
    index = defaultdict(list)  # rules without a whole literal token stand under "": all URLs run them
    for r in rules:
        rarest = min(tokens[r], key=lambda t: (counts.get(t.lower(), 0), t), default="")
        index[rarest].append((r, expression(r.pattern)))
    index = dict(index)

    def judge(batches):
        for batch in batches:
            out = []
            for url in batch.column(url_col).cast("string").to_pylist():
                host, path = split_url(url)
                whole = host + path
                fits = [r for t in {"", *re.findall(TOKEN, whole)} for r, e in index.get(t, ()) if e.match(whole)]
                site = max((r for r in fits if r.site), key=lambda r: (len(r.pattern), r.pattern), default=None)
                verdict = site.action if site else "block" if any(r.action == "block" for r in fits) else "allow"
                out.append((host, path, site and site.pattern.removeprefix("||"), verdict))
            rows = pa.Table.from_batches([batch]).select([c for c in batch.schema.names if c not in added])
            for name, values in zip(added, zip(*out) if out else [()] * 4):
                rows = rows.append_column(name, pa.array(values, pa.string()))
            yield from rows.to_batches()

    added = ("host", "path", "rule", "verdict")
    kept = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in added or c == url_col])
    schema = kept.select(*[c for c in kept.columns if c not in added],
                         *[F.lit("").cast("string").alias(c) for c in added]).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(judge, schema)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL, and the site rule that decided."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
