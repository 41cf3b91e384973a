"""Allow and block rules for URLs, held in a trie over reversed host labels and path segments.

A rule is a host and the start of a path. It fits that host and its subdomains, for paths with that start. Of several
that fit, the longest decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import corpus_table, share

#: Verdict, host and path start.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: What a URL gets that no rule fits.
OTHERWISE = "allow"
#: The trie is broadcast; a rule takes about 1 kB of it.
MOST_RULES = 500_000
PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both are empty without a scheme."""
    found = PARTS.search(url or "")
    return (found[1].translate(UPPER), found[2]) if found else ("", "")


class Node:
    """``down``: the next labels or segments; ``paths``: the trie of paths below a host; ``ends``: rules whose path ends
    within the next segment, by their part of it."""

    __slots__ = ("down", "ends", "paths")

    def __init__(self) -> None:
        self.down: dict[str, Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}
        self.paths: Node | None = None


def build_trie(rules: Sequence[tuple[str, str, str]]) -> Node:
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; the trie is made for {MOST_RULES} at most")
    root = Node()
    for verdict, host, path in sorted(rules):  # of equal rules, a block comes last and stays
        if not path.startswith("/"):
            raise ValueError(f"the path of a rule starts with a slash: {path!r}")
        node = root
        for label in reversed(host.translate(UPPER).split(".")):
            node = node.down.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *segments, last = path[1:].split("/")
        for segment in segments:
            node = node.down.setdefault(segment, Node())
        node.ends[last] = (host + path, verdict)
    return root


def longest_rule(root: Node, host: str, path: str) -> tuple[str | None, str | None]:
    """Rule and verdict of the longest rule that fits; of two as long, the one with the longer host."""
    best: tuple[str | None, str | None] = (None, None)
    if not path.startswith("/"):
        return best
    segments, node = path[1:].split("/"), root
    for label in reversed(host.split(".")):
        node = node.down.get(label)
        if node is None:
            break
        below = node.paths
        for segment in segments:
            if below is None:
                break
            for start, found in below.ends.items():
                if segment.startswith(start) and len(found[0]) >= len(best[0] or ""):
                    best = found
            below = below.down.get(segment)
    return best


def judge_url(url: Column, rules: Sequence[tuple[str, str, str]] = RULES, otherwise: str = OTHERWISE) -> Column:
    """``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict`` of a URL column, in one struct."""
    shared = share(build_trie(rules))

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string>")
    def judged(urls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])
        trie = shared()
        for array in urls:
            out = []
            for one in array.to_pylist():
                host, path = split_url(one)
                rule, verdict = longest_rule(trie, host, path)
                out.append({"host": host, "path": path, "rule": rule, "verdict": verdict or otherwise})
            yield pa.array(out, kind)

    return judged(url.cast("string"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    pages = corpus_table(spark, data_dir, "pages")
    return pages.select("page_id", judge_url(F.col("url")).alias("url")).select("page_id", "url.*")
