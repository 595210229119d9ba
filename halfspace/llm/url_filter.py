"""URL allowlist and blocklist filtering, implemented as a sort-merge range join using only built-in functions.

With its labels reversed, a host is prefixed by the key of each of its parent domains, so each rule
is an interval of sorted keys, and any two intervals are either nested or disjoint. Rules and URLs are
sorted together and scanned by a sweep line with a stack of open intervals. The first pass finds the rule
hosts that match each URL's host, and the second finds the longest matching path rule for each of those
hosts. Neither side is broadcast, so the lists can be as large as the crawl.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfspace.errors import require
from halfspace.functions.numeric import quoted
from halfspace.llm.batches import text_or_empty
from halfspace.llm.joins import range_partition_id, sample_range_bounds
from halfspace.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_SAMPLED_CHARACTERS = 2048


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (null if none) and ``verdict``.

    ``rules`` follows :data:`RULE_SCHEMA`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule (host plus path) takes precedence; ties go to the longer
    host, then to ``block``. URLs that match no rule get the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path. A rule without a path matches every
    path; one without a host or a valid verdict is ignored. Either input may be empty. All columns of
    ``df`` are materialized and joined once, so drop large columns that are not needed.
    """
    require(default in VERDICTS, f"the default verdict must be one of {VERDICTS}")
    passthrough_cols = [
        name for name in df.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    parsed = df.select(
        *[
            F.col(quoted(name)).alias(f"other_{index}")
            for index, name in enumerate(passthrough_cols)
        ],
        F.monotonically_increasing_id().alias("row"),
        _lower_ascii(
            F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, 2).alias(
            "path"
        ),
    )
    urls = materialize(parsed, "urls")
    joined = urls.join(
        _find_most_specific_rules(
            urls, materialize(_normalize_rules(rules), "url-rules")
        ),
        "row",
        "left",
    )
    return joined.select(
        *[
            F.col(f"other_{index}").alias(name)
            for index, name in enumerate(passthrough_cols)
        ],
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    by_rule = valid_rules.groupBy(
        _lower_ascii(F.col("host")).alias("host"), text_or_empty("path").alias("path")
    )
    return by_rule.agg(F.max("verdict").alias("verdict"))


def _find_most_specific_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    host_key = F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    ).alias("key")
    rule_hosts = rules.select(host_key, F.col("host").alias("value")).distinct()
    host_matches = _match_prefixes(urls.select("row", host_key, "path"), rule_hosts)
    probes = materialize(
        host_matches.select("row", F.explode("stack").alias("host"), "path"),
        "url-probes",
    )

    path_key = F.concat_ws("/", "host", "path").alias("key")
    rule = F.concat("host", "path")
    ranked = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("tie"),
        rule.alias("rule"),
        "verdict",
    )
    path_matches = _match_prefixes(
        probes.select("row", path_key), rules.select(path_key, ranked.alias("value"))
    )
    return (
        path_matches.filter(F.size("stack") > 0)
        .groupBy("row")
        .agg(F.max(F.element_at("stack", -1)).alias("winner"))
    )


def _match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each point's ``key`` with ``stack``: the ``value`` of every matching prefix, shortest first.

    Keys are hex-encoded so that ``-`` sorts before, and ``G`` after, any suffix. A point's position is
    salted with a hash of its row id, so equal keys can be split across range partitions. An interval
    is replicated only to the partitions that it overlaps.
    """
    position = F.concat(F.hex("key"), F.lit("-"), F.hex(F.hash("row")))
    salted_points = points.withColumn("position", position).drop("key")
    intervals = prefixes.select(
        F.hex("key").alias("start"),
        F.concat(F.hex("key"), F.lit("G")).alias("end"),
        "value",
    )
    positions = salted_points.select("position").union(intervals.select("start"))
    bounds = sample_range_bounds(
        positions.select(F.left("position", F.lit(_SAMPLED_CHARACTERS)))
    )

    partition_ids = F.sequence(
        range_partition_id(F.col("start"), bounds, "string"),
        range_partition_id(F.col("end"), bounds, "string"),
    )
    endpoints = intervals.withColumn(
        "range", F.explode_outer(partition_ids)
    ).selectExpr("range", "value", "stack(2, start, 1, end, -1) AS (position, step)")
    window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.coalesce(F.sum("step").over(window), F.lit(0)).cast("int").alias("depth")
    max_depth = endpoints.select(depth).agg(F.max("depth")).first()[0] or 1

    # The running depth is the stack pointer, and each slot holds the last interval opened at its depth.
    point_events = salted_points.withColumn(
        "range", range_partition_id(F.col("position"), bounds, "string")
    )
    events = point_events.unionByName(endpoints, allowMissingColumns=True).select(
        "*", depth
    )
    pushed = [
        F.when((F.col("step") == 1) & (F.col("depth") == slot + 1), F.col("value"))
        for slot in range(max_depth)
    ]
    stack = F.slice(
        F.array(*[F.last(value, ignorenulls=True).over(window) for value in pushed]),
        1,
        F.col("depth"),
    )
    return (
        events.withColumn("stack", stack)
        .filter(F.col("step").isNull())
        .select(*points.drop("key").columns, "stack")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
