"""URL filtering: explicit allow/block rules first, then boosted trees on lexical features.

Parsing, features, rules and trees are all built-in Spark expressions. The host is what follows the
first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path runs from there up
to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    floor,
    get,
    isnull,
    lit,
    log1p,
    pmod,
    regexp_extract,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from edgemeter.llm.boosting import BoostedTrees, fit_trees
from edgemeter.llm.frames import nest_columns, unnest_columns
from edgemeter.workspace import materialize, materialize_and_count

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_FOLDS = 5
_PRIOR_URLS = 20


def _entropy(column: str) -> str:
    """Build a SQL expression for a string column's Shannon entropy, in bits per character."""
    probabilities = f"""transform(
        array_distinct(regexp_extract_all({column}, '(?s).', 0)),
        letter -> 1 - length(replace({column}, letter)) / length({column}))"""
    return f"aggregate({probabilities}, 0D, (bits, share) -> bits - share * nvl(log2(share), 0))"


def _digit_ratio(column: str) -> str:
    return f"regexp_count({column}, '[0-9]') / greatest(length({column}), 1)"


LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "longest_label": "array_max(transform(split(host, '[.]'), label -> length(label)))",
    "url_digit_ratio": _digit_ratio("url"),
    "host_digit_ratio": _digit_ratio("host"),
    "url_entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "parameters": "regexp_count(query, '[^&]+')",
    "escapes": "regexp_count(url, '%[0-9A-Fa-f]{2}')",
    "ending_length": "length(substring_index(host, '.', -1))",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*)$', 1))",
}

# The host suffixes to compute statistics for, and the number of DNS labels in each.
_SUFFIXES = {"ending": 1, "domain": 2}
FEATURES = [
    *LEXICAL_FEATURES,
    *(f"{s}_{stat}" for s in _SUFFIXES for stat in ("rate", "urls")),
]


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus a table of labelled and blocked URL counts for each suffix type."""

    trees: BoostedTrees
    suffix_counts: dict[str, DataFrame]
    block_rate: float


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and the ``LEXICAL_FEATURES`` of each row's ``url``."""
    return unnest_columns(
        _with_lexical_features(_parse_urls(urls, nest_columns())),
        "host",
        "path",
        *LEXICAL_FEATURES,
    )


def train_url_model(
    labelled_urls: DataFrame, sample_rows: int = 50_000, **boosting_params
) -> UrlModel:
    """Train on rows with a ``url`` and a boolean ``blocked``, skipping those where either is null.

    Suffix statistics cover all rows and stay distributed. The trees (see ``fit_trees`` for further
    options) are fitted on at most ``sample_rows`` distinct rows, sampled by hash. Training uses
    out-of-fold suffix statistics, with folds assigned by host, to match inference on unseen hosts.
    With no labelled rows, the model blocks nothing.
    """
    valid_urls = labelled_urls.select(
        col("url").cast("string"), col("blocked").cast("boolean")
    ).dropna()
    parsed = _parse_urls(valid_urls.distinct(), col("blocked"))
    training_urls, blocked_count = materialize_and_count(
        parsed.withColumn("fold", pmod(F.hash("host"), _FOLDS)), "blocked"
    )
    total_count = training_urls.count()
    block_rate = blocked_count / max(total_count, 1)
    suffix_counts = {
        suffix: materialize(_out_of_fold_counts(training_urls, suffix))
        for suffix in _SUFFIXES
    }

    sample_key = pmod(xxhash64("url"), lit(max(total_count, 1)))
    sample = (
        training_urls.filter(sample_key < sample_rows)
        .orderBy(sample_key, "url", "blocked")
        .limit(sample_rows)
    )
    features = _with_suffix_statistics(
        _with_lexical_features(sample), suffix_counts, block_rate
    )
    feature_rows = features.select(*FEATURES, col("blocked").cast("int")).collect()
    training_matrix = np.array(sorted(feature_rows), np.float64).reshape(
        -1, len(FEATURES) + 1
    )
    trees = fit_trees(
        FEATURES, training_matrix[:, :-1], training_matrix[:, -1], **boosting_params
    )
    return UrlModel(trees, suffix_counts, block_rate)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule``, the ``verdict`` and the ``block_score``.

    ``rules`` maps patterns like ``example.org/ads/`` to ``allow`` or ``block``. A rule matches by
    path prefix on its host and all subdomains. The longest rule takes precedence, with ties broken
    lexicographically. If no rule matches, URLs scoring above ``threshold`` are blocked.

    Every row is classified, with a null URL treated as empty. Other columns pass through, and any
    with the same name as an output column are overwritten.
    """
    parsed = _parse_urls(pages, nest_columns()).withColumn(
        "fold", lit(None).cast("int")
    )
    features = _with_lexical_features(
        _with_suffix_statistics(parsed, model.suffix_counts, model.block_rate)
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    classified = (
        features.withColumn("block_score", model.trees.probability())
        .withColumn("fitting", _longest_matching_rule(rules))
        .withColumn("rule", col("fitting.rule"))
        .withColumn("verdict", coalesce("fitting.verdict", model_verdict))
    )
    return unnest_columns(classified, "host", "path", "rule", "verdict", "block_score")


def _parse_urls(urls: DataFrame, passthrough_column: Column) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (
        regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    return (
        urls.select(passthrough_column, url.alias("url"))
        .withColumns({"host": host, "path": path, "query": query})
        .withColumns(
            {s: substring_index("host", ".", -n) for s, n in _SUFFIXES.items()}
        )
    )


def _with_lexical_features(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {name: expr(sql) for name, sql in LEXICAL_FEATURES.items()}
    )


def _out_of_fold_counts(training_urls: DataFrame, suffix: str) -> DataFrame:
    """Count total and blocked URLs per suffix outside each fold; the last entry covers all folds."""
    fold_filters = [col("fold") != fold for fold in range(_FOLDS + 1)]
    return training_urls.groupBy(suffix).agg(
        array(*map(count_if, fold_filters)).alias("seen"),
        array(
            *(
                count_if(is_out_of_fold & col("blocked"))
                for is_out_of_fold in fold_filters
            )
        ).alias("refused"),
    )


def _with_suffix_statistics(
    parsed: DataFrame, suffix_counts: dict[str, DataFrame], prior: float
) -> DataFrame:
    """Add the smoothed block rate and log URL count for each suffix type.

    The counts are materialized, so Spark broadcasts them if small and otherwise splits skewed keys.
    """
    fold = coalesce("fold", lit(_FOLDS))
    url_count, blocked_count = (
        coalesce(get(name, fold), lit(0)) for name in ("seen", "refused")
    )
    smoothed_rate = (blocked_count + _PRIOR_URLS * prior) / (url_count + _PRIOR_URLS)
    scaled_count = url_count * when(isnull("fold"), 1).otherwise(_FOLDS / (_FOLDS - 1))
    for suffix, counts in suffix_counts.items():
        # Quantize the statistics, because exact values would leak the fold to the trees.
        statistics = {
            f"{suffix}_rate": F.round(smoothed_rate, 1),
            f"{suffix}_urls": floor(log1p(scaled_count)),
        }
        parsed = (
            parsed.join(counts, suffix, "left")
            .withColumns(statistics)
            .drop("seen", "refused")
        )
    return parsed


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    rule_matches = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"The rule {rule} must say {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        host_matches = concat(lit("."), "host").endswith(f".{host.lower()}")
        decision = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        rule_matches.append(
            when(host_matches & col("path").startswith(slash + path), decision)
        )
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
