"""Allow and block rules for URLs, looked up by their rarest literal token.

A filter list can hold many thousands of patterns, and running all of them on every URL is what
makes URL filtering slow. Here each rule is filed under the one of its literal tokens that the
URLs contain least often. The tokens of a URL fetch the rules filed under them, and only those
run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")


class UrlRule(NamedTuple):
    """``pattern`` is a host followed by the start of a path, as in ``example.com/en/``.

    It fits the host and all its subdomains when the URL's path starts with the rule's;
    ``*`` in the path stands for any characters.
    """

    pattern: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def rule_regex(pattern: str) -> re.Pattern[str]:
    """Expression that a host and path, joined, must match from the start."""
    return re.compile(r"(?:[^/]*\.)?" + ".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)


def rule_tokens(pattern: str) -> set[str]:
    """Tokens that stand whole in every URL the rule fits: what ``*`` or the end may extend is left out."""
    host, _, _ = pattern.partition("/")
    return {
        m[0]
        for m in TOKEN.finditer(pattern.lower())
        if (m.end() < len(pattern) and pattern[m.end()] != "*" or m.end() == len(host) < len(pattern)) and (m.start() == 0 or pattern[m.start() - 1] != "*")
    }


def token_counts(urls: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """How many URLs hold each token of the rules; one row per rule token reaches the driver."""
    tokens = sorted(set().union(*(rule_tokens(r.pattern) for r in rules))) if rules else []
    if not tokens:
        return {}
    held = F.array_intersect(F.split(F.lower("url"), "[^a-z0-9]+"), F.array(*map(F.lit, tokens)))
    return {r.token: r.n for r in urls.select(F.explode(held).alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()}


def index_rules(rules: Sequence[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token; under the empty token those that have none and always run."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule_tokens(rule.pattern), key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row (key, host, path, rule, verdict) for each row of ``pages``.

    The longest rule that fits decides, and of equally long ones the first in alphabetical order.
    Where none fits, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. Repeated rows are judged one by one; other columns are
    ignored. The rule list travels with the tasks, so it must fit into their memory.
    """
    urls = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    index = index_rules(rules, token_counts(urls, rules))
    columns = pa.schema([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {token: [(r, rule_regex(r.pattern)) for r in filed] for token, filed in index.items()}
        always = compiled.get("", [])
        for batch in batches:
            out = []
            for text in batch.column("url").to_pylist():
                host, path = split_url(text)
                target = host + path
                candidates = [*always, *(x for t in set(TOKEN.findall(target.lower())) for x in compiled.get(t, ()))]
                fitting = [r for r, regex in candidates if regex.match(target)]
                best = min(fitting, key=lambda r: (-len(r.pattern), r.pattern), default=None)
                out.append((host, path, best and best.pattern, best.verdict if best else default))
            found = [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), columns, strict=True)] if out else [pa.array([], f.type) for f in columns]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *found], names=["key", *columns.names])

    kind = urls.schema["key"].dataType.simpleString()
    judged = urls.mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("key", key)
