"""URL filtering with allow and block rules stored as sorted arrays of 64-bit xxHash digests.

A rule consists of a host and a path prefix. It matches URLs with that prefix on the host or any of
its subdomains. The arrays are memory-mapped, so all workers on an executor share one copy.
"""

from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollbook.llm import files
from rollbook.llm.tasks import prepare_workers
from rollbook.sources.paths import SharedPath
from rollbook.sources.scratch import create_scratch_folder, workspace

ALLOW, BLOCK = "allow", "block"

RULES_PER_FILE = 2_000_000
# Cap the total size, since every executor stores all rule files on local disk.
MAX_RULE_BYTES = 16 * 2**30

# The seed used by Spark's `xxhash64`.
_SEED = 42

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)), F.lit(""))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL has no `://`."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


@dataclass(frozen=True)
class RuleIndex:
    """Index metadata: digest file names, and the host depth and path lengths to look up."""

    file_names: dict[int, str]
    file_count: int
    max_labels: int
    path_lengths: tuple[int, ...]
    digest_bits: int

    def keys(self, host: str, path: str) -> list[str]:
        """Return the candidate rule keys for a URL, longest host first."""
        labels = host.rsplit(".", self.max_labels)[-self.max_labels :]
        prefixes = [
            path[:length] for length in self.path_lengths if length <= len(path)
        ]
        return [
            ".".join(labels[i:]) + prefix
            for i in range(len(labels))
            for prefix in prefixes
        ]

    def digests(self, keys: list[str]) -> np.ndarray:
        full_digests = np.array(
            [xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
        )
        return full_digests.view(np.int64) >> 64 - self.digest_bits


def index_url_rules(rules: DataFrame, digest_bits: int = 64) -> RuleIndex:
    """Write `rules` (host, path, verdict) to digest-sorted files and distribute them to executors.

    A null or empty path matches the whole host, and a missing leading `/` is added. Rules with no
    host, or a verdict other than allow or block, are ignored. If duplicate rules conflict, block
    takes precedence. Reducing `digest_bits` increases hash collisions but does not affect verdicts.
    """
    spark = rules.sparkSession
    prepare_workers(spark)
    folder = SharedPath(spark, create_scratch_folder(spark)).uri()
    prefix = f"url-rules-{uuid4().hex}"
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^(?=[^/])", "/")
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    distinct_rules = valid_rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"), path.alias("path")
    ).agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))

    def write_index_file(entries: pa.Table) -> pa.Table:
        file_id = entries["file"][0].as_py()
        file_name = f"{prefix}-{file_id}.arrow"
        entries = entries.drop_columns("file").sort_by("digest").combine_chunks()
        with files.creating(f"{folder}/{file_name}") as stream:
            with pa.ipc.new_file(stream, entries.schema) as writer:
                writer.write_table(entries)
        return pa.table({"file": [file_id], "name": [file_name]})

    with workspace() as materialize_temp:
        distinct_rules, rule_key = materialize_temp(distinct_rules), F.concat(
            "host", "path"
        )
        rule_count, total_bytes, max_labels, path_lengths = distinct_rules.agg(
            F.count("*"),
            F.sum(F.octet_length(rule_key)),
            F.max(F.size(F.split("host", r"\."))),
            F.sort_array(F.collect_set(F.length("path"))),
        ).first()
        if rule_count and total_bytes > MAX_RULE_BYTES:
            raise ValueError(f"the rules take more than {MAX_RULE_BYTES} bytes")
        file_count = rule_count // RULES_PER_FILE + 1
        digest = F.shiftright(F.xxhash64(rule_key), 64 - digest_bits)
        file_col = F.pmod(digest, F.lit(file_count)).alias("file")
        entries = distinct_rules.select(
            file_col, digest.alias("digest"), rule_key.alias("rule"), "blocks"
        )
        written_files = entries.groupBy("file").applyInArrow(
            write_index_file, "file long, name string"
        )
        file_names = dict(written_files.collect())
    for file_name in file_names.values():
        spark.sparkContext.addFile(f"{folder}/{file_name}")
    return RuleIndex(
        file_names, file_count, max_labels or 1, tuple(path_lengths), digest_bits
    )


@lru_cache(maxsize=1024)
def _memory_map_batch(path: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(path)).get_batch(0)


def _lookup_keys(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> np.ndarray:
    """Return each key's row in the sorted entries, or -1. Resolve hash collisions by rule text."""
    stored_digests = entries["digest"].to_numpy()
    rows = np.searchsorted(stored_digests, digests)
    matched_rows = np.full(len(digests), -1)
    pending = np.arange(len(digests))
    while len(pending := pending[rows[pending] < len(stored_digests)]):
        pending = pending[stored_digests[rows[pending]] == digests[pending]]
        is_match = pc.equal(entries["rule"].take(rows[pending]), keys.take(pending))
        is_match = is_match.to_numpy(zero_copy_only=False)
        matched_rows[pending[is_match]] = rows[pending[is_match]]
        pending = pending[~is_match]
        rows[pending] += 1
    return matched_rows


def _match_longest_rules(
    index: RuleIndex, hosts: pa.Array, paths: pa.Array
) -> pa.Array:
    """Return the longest matching rule for each URL, breaking ties by candidate key order."""
    keys_per_url = list(map(index.keys, hosts.to_pylist(), paths.to_pylist()))
    url_indices = np.repeat(
        np.arange(len(keys_per_url)), [len(url_keys) for url_keys in keys_per_url]
    )
    flat_keys = [key for url_keys in keys_per_url for key in url_keys]
    keys = pa.array(flat_keys, pa.large_string())
    digests = index.digests(flat_keys)
    is_rule, is_blocked = np.zeros((2, len(digests)), bool)
    for file_id, file_name in index.file_names.items():
        entries = _memory_map_batch(SparkFiles.get(file_name))
        key_indices = np.flatnonzero(digests % index.file_count == file_id)
        rows = _lookup_keys(entries, digests[key_indices], keys.take(key_indices))
        hits = key_indices[rows >= 0]
        is_rule[hits] = True
        is_blocked[hits] = (
            entries["blocks"].take(rows[rows >= 0]).to_numpy(zero_copy_only=False)
        )
    hits = np.flatnonzero(is_rule)
    hits = hits[np.argsort(-pc.utf8_length(keys.take(hits)).to_numpy(), kind="stable")]
    matched_urls, first_indices = np.unique(url_indices[hits], return_index=True)
    best_indices = np.full(len(keys_per_url), -1)
    best_indices[matched_urls] = hits[first_indices]
    best_indices = pa.array(best_indices, mask=best_indices < 0)
    columns = [
        keys.take(best_indices).cast(pa.string()),
        pa.array(is_blocked).take(best_indices),
    ]
    return pa.StructArray.from_arrays(columns, ["rule", "blocks"])


def with_url_verdicts(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching `rule`, and its `verdict`.

    Ties on rule length go to the longer host. If no rule matches, as with null and malformed URLs,
    `rule` is null and the verdict is `default`. Rows are evaluated independently, without a
    shuffle. Existing columns with these four names are replaced; other columns are preserved.
    """

    @F.arrow_udf("rule string, blocks boolean")
    def match_longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _match_longest_rules(index, hosts, paths)

    parsed = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    best_match = match_longest_rule("host", "path")
    verdict = (
        F.when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    return parsed.withColumns({"rule": best_match["rule"], "verdict": verdict})
