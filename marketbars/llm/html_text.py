"""Extract the main text of web pages by removing per-host boilerplate.

Each page is tokenized into a stream of tags and words. A suffix array over a host's distinct pages
finds the long substrings that many of them share, which form the host's template. Blocks covered by
the template are removed and unique content is kept. Adverts and comments vary between pages, so
anything the markup identifies as non-content is filtered out first.

Large hosts are split into parts. A phrase on half of a host's pages must be on half of the pages of
at least one part, so each part's suffix array generates candidate phrases, which are then counted
across the whole host. The result does not depend on the split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.frames import unique_column_name, apply_kernel
from marketbars.llm.kernels import boilerplate
from marketbars.sources.scratch import materialize, materialized

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# With too few pages in a part, every phrase would become a candidate.
_LEAST_PAGES_PER_PART = 16
# Parts are hash partitioned, so each task needs several for the load to balance.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for including a phrase of `phrase_tokens` tags and words in its host's template.

    A phrase is *usual* if it occurs on at least `usual_share` of the distinct pages and on at least
    `usual_pages` pages. It is *constant* if it meets the stricter `constant_share` and
    `constant_pages`. Only constant phrases apply inside an element marked as the article.
    Each suffix array covers about `part_bytes` of HTML.
    """

    phrase_tokens: int = 6
    usual_share: float = 0.5
    usual_pages: int = 2
    constant_share: float = 0.9
    constant_pages: int = 5
    part_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 < self.usual_share <= self.constant_share <= 1 <= self.phrase_tokens):
            raise ValueError(
                "a phrase needs a token, and a constant one at least the usual share"
            )
        if not 2 <= self.usual_pages <= self.constant_pages:
            raise ValueError(
                "a usual phrase needs two pages, and a constant one at least as many"
            )


def with_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add the extracted article `text` to `pages` (`url`, `html`), with one line per block.

    Character references are decoded and whitespace within a block is collapsed. `templates` can be
    reused from an earlier crawl with the same rule; by default they are detected from `pages`.

    Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is parsed to the
    end. Pages without a host have no template. Duplicate rows and pages count once for template
    detection, but each still gets its text. Empty input returns an empty DataFrame.
    """
    templates = (
        materialize(detect_host_templates(pages, rule))
        if templates is None
        else templates
    )
    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    lookup_df = templates.select(
        F.col("host").alias(host_col), F.struct("usual", "constant").alias(template_col)
    )
    page = F.struct(
        F.make_valid_utf8("html").alias("html"),
        f"{template_col}.usual",
        f"{template_col}.constant",
    )
    text = apply_kernel(
        page, partial(boilerplate.main_texts, width=rule.phrase_tokens), "string"
    )
    joined_df = pages.withColumn(host_col, _extract_host()).join(
        lookup_df, host_col, "left"
    )
    return joined_df.withColumn("text", text).drop(host_col, template_col)


def detect_host_templates(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the `usual` and `constant` phrase hashes for each `host` that has a template.

    The token streams are shuffled once and read twice, to generate candidates and to count them.
    """
    streams_df = _distinct_streams(pages, rule)
    matched_phrases = apply_kernel(
        F.struct("stream", "candidates"),
        partial(boilerplate.phrases_present, width=rule.phrase_tokens),
        "array<bigint>",
    )
    # Append a null sentinel phrase to every page so that its count is the host's page count.
    phrases = F.explode(
        F.array_append(matched_phrases, F.lit(None).cast("bigint"))
    ).alias("phrase")
    counts_df = (
        streams_df.join(
            _find_candidate_phrases(streams_df, rule), ["host", "part"], "left"
        )
        .select("host", phrases)
        .groupBy("host", "phrase")
        .agg(F.count("*").alias("n"))
        .groupBy("host")
        .agg(
            F.max("n").alias("n_pages"),
            F.collect_list(F.struct("phrase", "n")).alias("counts"),
        )
    )

    def select_frequent_phrases(min_share: float, min_pages: int) -> Column:
        threshold = F.greatest(F.col("n_pages") * min_share, F.lit(min_pages))
        return F.array_compact(
            F.filter("counts", lambda count: count["n"] >= threshold)["phrase"]
        )

    return counts_df.select(
        "host",
        select_frequent_phrases(rule.usual_share, rule.usual_pages).alias("usual"),
        select_frequent_phrases(rule.constant_share, rule.constant_pages).alias(
            "constant"
        ),
    ).filter("size(usual) > 0")


def _distinct_streams(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return one token `stream` per distinct page, partitioned by `host` and `part` (out of `parts`)."""
    host_pages_df = pages.select(_extract_host().alias("host"), "html").filter(
        "host != ''"
    )
    # Suffix arrays are expensive to build per byte, so use smaller partitions than other shuffles.
    n_partitions = 2 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        host_pages_df.withColumn("html", F.make_valid_utf8("html"))
        .mapInArrow(
            boilerplate.token_streams, "host string, digest binary, stream string"
        )
        .join(_find_large_hosts(host_pages_df, rule, n_partitions), "host", "left")
        .withColumn("parts", F.expr("coalesce(parts, 1)"))
        .withColumn("part", F.expr("pmod(xxhash64(digest), parts)"))
        .repartition(n_partitions, "host", "part")
        .groupBy("host", "part", "parts", "digest")
        .agg(F.min("stream").alias("stream"))
    )


def _find_large_hosts(
    host_pages_df: DataFrame, rule: TemplateRule, n_partitions: int
) -> DataFrame:
    """Return the number of `parts` for each `host` too large for one suffix array or one task."""
    aggregations = F.sum(F.octet_length("html")).alias("size"), F.count("html").alias(
        "n_pages"
    )
    with materialized(
        host_pages_df.groupBy("host").agg(*aggregations)
    ) as host_stats_df:
        balanced_part_bytes = host_stats_df.agg(F.sum("size")).scalar() / (
            _PARTS_PER_TASK * n_partitions
        )
        parts_by_size = F.try_divide(
            "size", F.least(balanced_part_bytes, F.lit(rule.part_bytes))
        )
        n_parts = F.ceil(
            F.least(parts_by_size, F.col("n_pages") / _LEAST_PAGES_PER_PART)
        )
        return materialize(
            host_stats_df.select("host", n_parts.alias("parts")).filter("parts > 1")
        )


def _find_candidate_phrases(streams_df: DataFrame, rule: TemplateRule) -> DataFrame:
    """Collect the `candidates` from all parts of a `host` and replicate them to each `part`."""
    candidates_df = streams_df.sortWithinPartitions("host", "part").mapInArrow(
        partial(
            boilerplate.repeated_phrases,
            width=rule.phrase_tokens,
            min_share=rule.usual_share,
        ),
        "host string, parts bigint, phrases array<bigint>",
    )
    return (
        candidates_df.selectExpr("host", "parts", "explode(phrases) AS phrase")
        .groupBy("host", "parts")
        .agg(F.collect_set("phrase").alias("candidates"))
        .selectExpr("host", "explode(sequence(0L, parts - 1)) AS part", "candidates")
    )


def _extract_host() -> Column:
    return F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
