"""Match URLs against allow and block rules using a sort-merge range join.

The join key is the host with its labels reversed: ``www.example.org`` becomes ``org/example/www/``. A host and its
subdomains form one key interval, and any two intervals are disjoint or nested. Rules and URLs are sorted together and
scanned once, with the rules covering the current key on a stack. Neither side is broadcast, so both can be any size.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm.sampling import hash_sample
from forecourt.workspace import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 50


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column | str, suffix: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), suffix)


def _with_url_keys(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    parsed = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    # Salt the key to spread skewed hosts across partitions. Hosts never contain "#", so it stays in its host's interval.
    salt = F.concat(F.lit("/#"), F.hex(F.hash("page_id", "path")))
    return parsed.withColumn("key", _host_key("host", salt))


def _range_bounds(keys: DataFrame, n_partitions: int) -> list[str]:
    """Estimate boundaries for evenly sized range partitions from a bounded sample of the keys."""
    sample = sorted(
        row.key
        for row in hash_sample(
            keys, "key", n_partitions * _SAMPLES_PER_RANGE, keys.count()
        ).collect()
    )
    return (
        [sample[i * len(sample) // n_partitions] for i in range(1, n_partitions)]
        if sample
        else []
    )


def _match_longest_prefix(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each URL in a sorted partition to its longest rule. Rows with a verdict are rules; the rest are URLs."""
    # Open intervals, outermost first, as (key, host, verdicts by path length and path).
    stack: list[tuple[str, str, dict[int, dict[str, str]]]] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, host, {}))
                stack[-1][2].setdefault(len(path), {})[path] = verdict
                continue
            rule = None
            for _, rule_host, by_length in stack:
                for length, by_path in by_length.items():
                    if path[:length] in by_path and (
                        rule is None or len(rule_host) + length >= len(rule)
                    ):
                        rule = rule_host + path[:length]
                        verdict = by_path[path[:length]]
            rules.append(rule)
            verdicts.append(verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        with_rule = urls.append_column("rule", pa.array(rules, pa.string()))
        yield with_rule.append_column("verdict", pa.array(verdicts, pa.string()))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, and its ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's. The longest rule wins, with ties broken by longer host, then ``block`` over ``allow``. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The host is the text between the first ``://`` and the path, with A-Z lowercased. A null URL, or one without
    ``://``, has an empty host and path. Rules with a null host or verdict are ignored, and a null path matches any
    path. Duplicate rules count once, duplicate pages are kept, other columns are ignored, and either input may be empty.
    """
    urls = materialize(_with_url_keys(pages), "urls")
    host = _lower_ascii("host")
    intervals = rules.dropna(subset=["host", "verdict"]).select(
        host.alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
        _host_key(host, F.lit("/")).alias("key"),
        # "0" sorts immediately after "/", giving an exclusive upper bound.
        _host_key(host, F.lit("0")).alias("end"),
    )
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(
        urls.select("key").union(intervals.select("key")), n_partitions
    )

    @F.arrow_udf("int")
    def get_partition(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    # Replicate each rule to every partition its interval overlaps, so each scan starts with the rules already in effect.
    replicated_rules = intervals.withColumn(
        "range", F.explode(F.sequence(get_partition("key"), get_partition("end")))
    ).drop("end")
    schema = (
        StructType(urls.drop("key").schema.fields)
        .add("rule", "string")
        .add("verdict", "string")
    )
    return (
        urls.withColumn("range", get_partition("key"))
        .unionByName(replicated_rules, allowMissingColumns=True)
        .repartitionById(n_partitions, "range")
        .sortWithinPartitions("key", "verdict")
        .mapInArrow(_match_longest_prefix, schema)
        .fillna(default, ["verdict"])
    )
