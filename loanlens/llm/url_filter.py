"""Exact allow and block lists for URLs, held in Bloom filter cascades.

A rule such as ``example.com/de/`` fits its host, all subdomains, and every path that
starts with its path. The keys under which a URL can be listed are the endings of its
host joined with the beginnings of its path.

A Bloom filter of the listed keys also lets some other keys pass. One pass over the
corpus finds these, a second filter encodes them, a third the listed keys that the
second lets pass, and so on until none is left. For every key of the corpus the levels
together answer exactly, so URLs are judged without a join against the lists.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Share of unlisted keys that the first level lets pass: one in a million, so the second
# level stays small beside the lists even for billions of URLs.
FIRST_RATE, NEXT_RATE = 1e-6, 0.5


class Bloom:
    """Bloom filter of text keys."""

    def __init__(self, keys: Iterable[str], rate: float, seed: int):
        keys = list(keys)
        self.seed, self.probes = seed, max(1, round(-log(rate, 2)))
        self.size = max(64, ceil(len(keys) * self.probes / log(2)))
        bits = np.zeros(self.size, bool)
        for key in keys:
            bits[self.places(key)] = True
        self.bits = np.packbits(bits, bitorder="little").tobytes()

    def places(self, key: str) -> list[int]:
        code = xxhash.xxh3_128_intdigest(key.encode("utf-8", "surrogatepass"), self.seed)
        a, b = code >> 64, code & ((1 << 64) - 1) | 1
        return [(a + i * b) % self.size for i in range(self.probes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[i >> 3] >> (i & 7) & 1 for i in self.places(key))


class Cascade:
    """Levels of Bloom filters that are exact for ``listed`` and ``others`` together."""

    def __init__(self, first: Bloom, listed: set[str], others: set[str]):
        self.levels = [first]
        inside, outside = listed, {k for k in others if k in first}
        while outside:
            self.levels.append(Bloom(outside, NEXT_RATE, len(self.levels)))
            inside, outside = outside, {k for k in inside if k in self.levels[-1]}

    def __contains__(self, key: str) -> bool:
        """A key is listed if the first level that stops it is an even one (from 1)."""
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: str, path: str, longest_host: int, path_lengths: list[int]) -> list[str]:
    """Keys under which a URL may be listed, longest first. Endings of the host that are longer
    than any listed host cannot be."""
    starts = [path[:n] for n in path_lengths if n <= len(path)]
    ends = [host] if len(host) <= longest_host else []
    at = host.find(".", max(0, len(host) - longest_host - 1))
    while at >= 0:
        ends.append(host[at + 1 :])
        at = host.find(".", at + 1)
    return sorted((end + start for end in ends for start in starts), key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row with a ``url``.

    ``rules`` maps ``host/path`` to a verdict. The longest fitting rule decides; without
    one ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path and fits no rule. Added columns replace
    columns with the same names.
    """
    added = ["host", "path", "rule", "verdict"]
    pages = pages.drop(*added).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    lists: dict[str, set[str]] = {}
    for rule, verdict in rules.items():
        lists.setdefault(verdict, set()).add(rule)
    hosts = {rule: len(rule.split("/")[0]) for rule in rules}
    lengths = max(hosts.values(), default=0), sorted({len(rule) - host for rule, host in hosts.items()})
    first = {verdict: Bloom(keys, FIRST_RATE, 0) for verdict, keys in lists.items()}
    context = pages.sparkSession.sparkContext
    first_levels = context.broadcast(list(first.values()))

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = set()
        for batch in batches:
            for host, path in set(zip(*(c.to_pylist() for c in batch.columns))):
                found.update(k for k in rule_keys(host, path, *lengths) if any(k in level for level in first_levels.value))
        yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["key"])

    # The listed keys that occur, and about one in a million of the others.
    seen = {r.key for r in pages.select("host", "path").mapInArrow(passing, "key string").distinct().collect()}
    cascades = context.broadcast({verdict: Cascade(first[verdict], keys, seen - keys) for verdict, keys in lists.items()})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                fits = ((k, v) for k in rule_keys(host, path, *lengths) for v, listed in cascades.value.items() if k in listed)
                found.append(next(fits, (None, default)))
            rule, verdict = (pa.array(c, pa.string()) for c in (list(zip(*found)) or [(), ()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], [*batch.schema.names, "rule", "verdict"])

    schema = T.StructType([*pages.schema.fields, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return pages.mapInArrow(judge, schema)
