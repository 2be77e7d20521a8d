"""URL allowlist and blocklist matching using a broadcast trie.

The trie is keyed by a rule's host labels in reverse order, followed by its path segments. A lookup traverses the URL's
host labels, then its path under each host that has rules, so the cost per URL does not grow with the number of rules.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm.rows import field, prefix_columns, restore_columns
from rotorwatch.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Sentinel key linking a host to its paths and a path to its rules. Safe because no label or segment contains a slash.
_PATH_SUBTREE_KEY = "/"
# Field order defines match precedence: longest rule, then longest host, then "block" over "allow".
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"
_ARROW_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_NO_MATCH = (-1, -1, None, None)


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Rules from entries such as ``example.com/en/``. An entry without a slash covers every path of its host."""
    entries_by_verdict = {ALLOW: allow, BLOCK: block}
    parsed = [
        (entry.partition("/"), verdict)
        for verdict, entries in entries_by_verdict.items()
        for entry in entries
    ]
    rules = [
        {"host": host, "path": slash + rest, "verdict": verdict}
        for (host, slash, rest), verdict in parsed
    ]
    schema = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rules, schema))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    url_col: str = "url",
    trie_bytes: int = 8 << 20,
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule`` and the ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest match wins; ties prefer the longer host, then blocking. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rules with a null host or verdict are ignored, and a null
    path is treated as empty.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL. It is ASCII-lowercased
    but not otherwise normalized. Host and path are empty if the URL is null or has no ``://``. Rows are classified
    independently, so duplicates are preserved and empty input produces empty output. The four added columns overwrite
    existing ones with the same names.

    Each trie holds about ``trie_bytes`` of rule text. Larger rule sets are sharded and take one pass per shard.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default must be '{ALLOW}' or '{BLOCK}', not {default!r}."
        )
    url = F.coalesce(field(url_col), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    classified = prefix_columns(pages).withColumns(
        {
            "host": _lower_ascii(host),
            "path": path,
            "match": F.lit(None).cast(_MATCH_SCHEMA),
        }
    )
    trie = None
    for shard in _shard_rules(rules, trie_bytes):
        if trie:
            classified = materialize(classified)
            trie.destroy()
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(shard.collect()))
        classified = classified.withColumn(
            "match", F.greatest("match", _longest_trie_match(trie))
        )
    return restore_columns(
        classified,
        "host",
        "path",
        rule="match.rule",
        verdict=F.coalesce("match.verdict", F.lit(default)),
    )


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a nested-dict trie from ``(host, path, verdict)`` rules. A rule's last path segment matches by prefix."""
    root: dict = {}
    for host, path, verdict in rules:
        *segments, last_segment = path.split("/")
        node = root
        for edge in (
            *reversed(host.split(".")),
            _PATH_SUBTREE_KEY,
            *segments,
            _PATH_SUBTREE_KEY,
            len(last_segment),
        ):
            node = node.setdefault(edge, {})
        node[last_segment] = max(
            node.get(last_segment, _NO_MATCH),
            (len(host + path), len(host), verdict, host + path),
        )
    return root


def find_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATH_SUBTREE_KEY)
        for segment in segments:
            if node is None:
                break
            for length, rules_by_prefix in node.get(_PATH_SUBTREE_KEY, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    yield match
            node = node.get(segment)


def _shard_rules(rules: DataFrame, trie_bytes: int) -> list[DataFrame]:
    valid_rules = rules.dropna(subset=["host", "verdict"]).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    total_bytes, invalid_verdict = valid_rules.agg(
        F.sum(F.octet_length(F.concat("host", "path", "verdict"))),
        F.min(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"A rule's verdict must be '{ALLOW}' or '{BLOCK}', not {invalid_verdict!r}."
        )
    num_shards = math.ceil((total_bytes or 0) / trie_bytes)
    shard_id = F.pmod(F.xxhash64("host", "path"), F.lit(num_shards))
    return [
        valid_rules.filter(shard_id == shard).distinct() for shard in range(num_shards)
    ]


def _longest_trie_match(trie: Broadcast) -> Column:
    @F.arrow_udf(_MATCH_SCHEMA)
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(find_matching_rules(trie.value, *url), default=_NO_MATCH)
                for url in urls
            ],
            _ARROW_MATCH_TYPE,
        )

    return find_longest_match("host", "path")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
