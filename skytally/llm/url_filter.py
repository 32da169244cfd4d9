"""Allow or block URLs using a sort-merge range join against a rules table.

With its labels reversed, ``www.example.org`` becomes ``org.example.www.``, so a domain and its subdomains form the
interval of keys prefixed by the domain's key. These intervals are either nested or disjoint, so rules and URLs can
be sorted together and scanned in one pass with a stack of open intervals. The first pass matches each host to its
enclosing rule domains, and the second matches rule paths within those domains. Neither table is broadcast, and a
skewed host, whether it has most of the URLs or most of the rules, is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import unwrap_rows, wrap_rows
from skytally.storage.workspace import checkpointed

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# An interval's start key (its prefix) and the value assigned to the keys it contains.
Interval = tuple[str, str]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A null rule path is treated as empty. Rules
    with an invalid host or verdict are ignored. Rules are deduplicated, but duplicate pages are preserved.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = wrap_rows(pages, host=_lower_case(host), path=path)
    rules = rules.select(
        _lower_case(F.col("host")).alias("host"), "path", "verdict"
    ).fillna({"path": ""})
    rules = rules.filter(
        F.col("host").rlike(r"\A[^/]+\z") & F.col("verdict").isin(ALLOW, BLOCK)
    )

    distinct_urls = parsed_pages.select("host", "path").distinct()
    rule_domains = rules.select(
        _host_key("host").alias("key"), F.col("host").alias("value")
    ).distinct()
    domain_matches = prefix_join(
        distinct_urls.withColumn("key", _host_key("host")), rule_domains
    )
    domain_matches = domain_matches.select(
        "host", "path", F.col("value").alias("domain"), _path_key("value").alias("key")
    )
    rule_paths = rules.groupBy(_path_key("host").alias("key")).agg(
        F.max("verdict").alias("value")
    )
    rule_matches = prefix_join(domain_matches, rule_paths)

    rule = F.concat("domain", F.substr("prefix", F.length("domain") + len("./") + 1))
    precedence = F.struct(
        F.length(rule),
        F.length("domain"),
        rule.alias("rule"),
        F.col("value").alias("verdict"),
    )
    best_matches = rule_matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    # Checkpointing gives this side of the join its own shuffle, which lets Spark split a skewed URL's partition.
    best_matches = checkpointed(best_matches).select(
        F.struct("host", "path").alias("place"), "winner"
    )
    result = parsed_pages.withColumn("place", F.struct("host", "path")).join(
        best_matches, "place", "left"
    )
    result = result.withColumn("verdict", F.coalesce("winner.verdict", F.lit(default)))
    return unwrap_rows(result, "host", "path", "winner.rule", "verdict")


def prefix_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to every interval whose ``key`` is a prefix of its own, adding ``prefix`` and ``value``.

    Interval keys must be distinct so that stack depth is bounded by key length. Each task scans one range
    partition, starting with the intervals left open by the preceding partitions.
    """
    passthrough_cols = [name for name in probes.columns if name != "key"]
    events = probes.unionByName(intervals, allowMissingColumns=True).withColumn(
        "is_probe", F.isnull("value")
    )
    events = events.repartitionByRange(
        "key", "is_probe", *passthrough_cols
    ).sortWithinPartitions("key", "is_probe")
    events = checkpointed(events.withColumn("range_no", F.spark_partition_id()))
    initial_stacks_bc = probes.sparkSession.sparkContext.broadcast(
        _compute_initial_stacks(events)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in batches:
            if stack is None:
                stack = list(initial_stacks_bc.value[batch["range_no"][0].as_py()])
            row_indices, matches = [], []
            for row_idx, (key, value) in enumerate(
                zip(batch["key"].to_pylist(), batch["value"].to_pylist())
            ):
                _pop_closed_intervals(stack, key)
                if value is None:
                    row_indices += [row_idx] * len(stack)
                    matches += stack
                else:
                    stack.append((key, value))
            if row_indices:
                prefixes, values = map(pa.array, zip(*matches))
                yield batch.select(passthrough_cols).take(row_indices).append_column(
                    "prefix", prefixes
                ).append_column("value", values)

    return events.mapInArrow(
        scan_partition,
        events.select(*passthrough_cols, F.col("key").alias("prefix"), "value").schema,
    )


def _compute_initial_stacks(events: DataFrame) -> dict[int, list[Interval]]:
    """Compute each partition's initial stack from the intervals still open at the end of earlier partitions."""
    last_keys = events.groupBy("range_no").agg(F.max("key").alias("last_key"))
    open_events = events.join(F.broadcast(last_keys), "range_no").filter(
        F.startswith("last_key", "key")
    )
    intervals_agg = F.collect_list(F.when(~F.col("is_probe"), F.struct("key", "value")))
    initial_stacks, stack = {}, []
    for range_no, last_key, open_intervals in sorted(
        open_events.groupBy("range_no", "last_key").agg(intervals_agg).collect()
    ):
        initial_stacks[range_no] = list(stack)
        _pop_closed_intervals(stack, last_key)
        stack += sorted(map(tuple, open_intervals))
    return initial_stacks


def _pop_closed_intervals(stack: list[Interval], key: str) -> None:
    while stack and not key.startswith(stack[-1][0]):
        stack.pop()


def _lower_case(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def _host_key(host_col: str) -> Column:
    """Build a reversed-label join key. The trailing dot stops ``example.org`` from matching ``examples.org``."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key(host_col: str) -> Column:
    return F.concat(_host_key(host_col), F.lit("/"), "path")
