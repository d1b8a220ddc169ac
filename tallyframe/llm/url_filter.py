"""Block or allow URLs by a sorted array of rule digests.

A rule is a host and a path prefix. The rules' 64-bit xxhash digests are sorted
and written to one file together with the full strings. Executors map the file
into memory, so the tasks of a machine share it. The array also has each rule's
host with the lengths of its paths: a URL's host and the domains above it are
searched first, then its path cut to the lengths that those hosts have. A hit
counts only if the stored string is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.llm.common import open_path
from tallyframe.session import scratch_path

RULE = np.dtype([("digest", "<u8"), ("start", "<i8"), ("length", "<i4"), ("value", "<i4")])


class Rule(NamedTuple):
    """``host`` covers its subdomains; ``path`` is how the URL's path must start."""

    host: str
    path: str
    verdict: str  # "allow" or "block"


def _text(host: str, path: str) -> bytes:
    return f"{host}\n{path}".encode()


def pack(rules: list[Rule]) -> tuple[int, bytes]:
    """The number of entries, and the entries sorted by digest with their full strings.

    A rule's value is 1 if it allows; the last of equal rules counts. A host's
    value is the number of different path lengths, which follow its string.
    """
    texts = {_text(rule.host, rule.path): (int(rule.verdict == "allow"), b"") for rule in rules}
    lengths = {}
    for rule in rules:
        lengths.setdefault(rule.host, set()).add(len(rule.path))
    for host, found in lengths.items():
        texts[host.encode()] = len(found), np.array(sorted(found), "<i4").tobytes()
    rows, start = np.zeros(len(texts), RULE), 0
    for n, (text, (value, more)) in enumerate(texts.items()):
        rows[n] = (xxh64_intdigest(text), start, len(text), value)
        start += len(text) + len(more)
    return len(rows), np.sort(rows, order="digest").tobytes() + b"".join(
        text + more for text, (_, more) in texts.items())


class RuleIndex:
    """Rules in a mapped file."""

    def __init__(self, path: str, count: int):
        data = np.memmap(path, np.uint8, "r")
        self.rows = data[:count * RULE.itemsize].view(RULE)
        self.text = data[count * RULE.itemsize:]

    def find(self, pieces: list[bytes]) -> np.ndarray:
        """The rule equal to each piece, or -1."""
        digests = np.array([xxh64_intdigest(piece) for piece in pieces], np.uint64)
        first = np.searchsorted(self.rows["digest"], digests)
        found = np.full(len(pieces), -1)
        nearest = self.rows["digest"][np.minimum(first, len(self.rows) - 1)]
        for n in np.flatnonzero(nearest == digests):
            at = first[n]
            while at < len(self.rows) and self.rows["digest"][at] == digests[n]:
                rule = self.rows[at]
                if self.text[rule["start"]:rule["start"] + rule["length"]].tobytes() == pieces[n]:
                    found[n] = at
                at += 1
        return found

    def path_lengths(self, at: int) -> list[int]:
        """The lengths that the paths of a host's rules have."""
        host = self.rows[at]
        start = host["start"] + host["length"]
        return np.frombuffer(self.text[start:start + 4 * host["value"]].tobytes(), "<i4").tolist()


def domains(host: str, longest: int) -> Iterator[str]:
    """The host and the domains above it, as far as they have at most ``longest`` characters."""
    start = max(0, len(host) - longest)
    if start:
        start = host.find(".", start - 1) + 1 or len(host) + 1
    while start <= len(host):
        yield host[start:]
        start = host.find(".", start) + 1 or len(host) + 1


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: ``(id, host, path, rule, verdict)``.

    ``host`` is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; ``path`` goes on up to ``?``, ``#`` or the end.
    Both are empty for a null URL and one without ``://``. A rule fits its host
    and all subdomains if the path starts with the rule's. The longest rule that
    fits decides, of equally long ones that with the longer host; without any,
    ``rule`` is null and the verdict is ``default``. Repeated rows are judged alike. Rules are the caller's
    list, so they fit in the driver's memory.
    """
    spark = pages.sparkSession
    schema = pages.select(F.col(id_col)).schema
    for name in ("host", "path", "rule", "verdict"):
        schema = schema.add(name, "string")
    longest = max((len(rule.host) for rule in rules), default=0)
    count, packed = pack(rules)
    target = scratch_path(spark, "url-rules")
    system, path = open_path(target)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as file:
        file.write(packed)
    spark.sparkContext.addFile(target)
    name = target.rpartition("/")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name), count) if count else None
        for batch in batches:
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            rules_found, verdicts = [None] * len(batch), [default] * len(batch)
            above = [(n, domain) for n, host in enumerate(hosts) for domain in domains(host, longest)]
            pieces = []
            if index and above:
                known = index.find([domain.encode() for _, domain in above])
                pieces = [(length + len(domain), len(domain), n, _text(domain, paths[n][:length]))
                          for (n, domain), at in zip(above, known.tolist()) if at >= 0
                          for length in index.path_lengths(at) if length <= len(paths[n])]
            if pieces:
                pieces.sort()  # the longest comes last
                for (*_, n, piece), at in zip(pieces, index.find([piece[-1] for piece in pieces]).tolist()):
                    if at >= 0:
                        rules_found[n] = piece.decode().replace("\n", "", 1)
                        verdicts[n] = "allow" if index.rows["value"][at] else "block"
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch["host"], batch["path"],
                 pa.array(rules_found, pa.string()), pa.array(verdicts, pa.string())],
                names=schema.names)

    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.select(F.col(id_col), host.alias("host"), path.alias("path")).mapInArrow(run, schema)
