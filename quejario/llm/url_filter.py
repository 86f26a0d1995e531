"""URL filtering with allow and block rules on host and path, resolved by longest match."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quejario.llm.tasks import make_arrow_udf, sanitize_text

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(slots=True)
class _Node:
    """Trie node. `rules` is keyed by each rule's last path segment, which may be partial."""

    children: dict[str, _Node] = field(default_factory=dict)
    rules: dict[str, Rule] = field(default_factory=dict)
    longest_key: int = 0

    def descend(self, keys: list[str]) -> Iterator[_Node]:
        node = self
        for key in keys:
            if (node := node.children.get(key)) is None:
                return
            yield node


class RuleTrie:
    """Trie of rules, keyed by reversed host labels and then by path segments.

    Segments keep their trailing slash so they cannot collide with labels. The longest match has the
    most host labels, with ties broken by path length. For the same host and path, block takes
    precedence over allow.
    """

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._root = _Node()
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host or "/" in rule.host:
                raise ValueError(
                    f"{rule} needs a verdict of allow or block, and a host"
                )
            rule = rule._replace(host=rule.host.translate(_LOWER_CASE))
            *dirs, last_segment = rule.path.split("/")
            node = self._root
            for key in [
                *reversed(rule.host.split(".")),
                *(f"{name}/" for name in dirs),
            ]:
                node = node.children.setdefault(key, _Node())
            if last_segment not in node.rules or rule.verdict == BLOCK:
                node.rules[last_segment] = rule
                node.longest_key = max(node.longest_key, len(last_segment))

    def longest_match(self, host: str, path: str) -> Rule | None:
        segments = path.split("/")
        dirs = [f"{name}/" for name in segments[:-1]]
        for host_node in reversed([*self._root.descend(host.split(".")[::-1])]):
            for node, segment in reversed(
                [*zip([host_node, *host_node.descend(dirs)], segments)]
            ):
                for length in range(min(len(segment), node.longest_key), -1, -1):
                    if rule := node.rules.get(segment[:length]):
                        return rule
        return None


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Return `pages` with the `host`, `path`, matching `rule` and `verdict` for each `url`.

    The host starts after the first `://` and ends at `/`, `?` or `#`; its ASCII letters are
    lowercased. The path runs from there to `?` or `#`. Both are empty if the URL is null or has no
    `://`. If no rule matches, `rule` is null and `verdict` is `default`. All rows are preserved,
    and existing columns with any of the four output names are overwritten.

    No shuffle is required. The trie is broadcast, so exceeding `MAX_RULES` raises ValueError.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{len(rules)} rules are more than the {MAX_RULES} that a trie may hold"
        )
    if default not in (ALLOW, BLOCK):
        raise ValueError("the default verdict must be allow or block")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        )
        rule_names = pa.array(
            [rule and rule.host + rule.path for rule in matches], pa.string()
        )
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([rule_names, verdicts], ["rule", "verdict"])

    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    match_udf = make_arrow_udf(
        pages.sparkSession, match_rules, "rule string, verdict string"
    )
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", match_udf("host", "path"))
        .withColumns({"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")})
    )
