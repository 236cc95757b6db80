"""Filter pages by URL rules, falling back to host reputation when no rule matches.

The bad-page rate follows a three-level hierarchical beta-binomial model: a host's rate varies around that of its
registered domain, a domain's around that of its public suffix, and a suffix's around the global rate. The
variance is estimated from the labelled pages. A host with few labels is therefore scored mostly by its prior, and
one with many by its own labels. A host is blocked if the lower bound of its posterior exceeds the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from vitrine.llm.corpus import pack_original_columns, hashable_row, unpack_with_results
from vitrine.llm.expressions import ascii_lower, null_to_empty
from vitrine.llm.workspace import Materializer, scratch_tables, store
from vitrine.operators.lookup import Dimension

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
HOST_LEVELS = ("site", "domain", "suffix", "web")

# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "edu.au github.io gov.br gov.uk net.au org.au org.br org.uk wordpress.com"
).split()

# Prior strength as a pseudo-count of pages: its bounds, and the default when no two siblings have labels to compare.
WEAKEST_PRIOR = 1.0
STRONGEST_PRIOR = 1000.0
DEFAULT_PRIOR = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks; it cannot {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    url_labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.4,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Classify each page by its ``url``, given ``url_labels``: labelled pages with a ``url`` and a boolean ``bad``.

    Adds ``host`` and ``path``; the longest matching ``rule``, or null; the ``verdict``; and the host's posterior
    ``bad_share`` with its lower ``bad_share_bound`` at the given ``confidence``. Length ties go to the first rule.

    A URL that is null or lacks ``://`` has an empty host and path, and all such pages share one reputation.
    Labels with a null ``bad`` are ignored, and duplicates are each counted. Page rows are classified independently.
    Without labels, only rules can block a page. Empty ``pages`` produces empty output.
    """
    host, path = col("host"), col("path")
    all_urls_df = url_labels.select("url", "bad").union(pages.select("url", lit(None)))
    with scratch_tables(pages.sparkSession) as materialize:
        reputations_df = store(
            compute_host_reputations(all_urls_df, multi_label_suffixes, materialize)
        )
    parsed_df = pack_original_columns(pages, *_parse_url("url")).withColumn(
        "site", _normalize_host(host)
    )
    scored_df = Dimension(reputations_df, ["site"]).attach_to(
        parsed_df, [hashable_row()]
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    matched_rule = coalesce(*rule_matches, lit(None).cast("array<string>"))
    bad = col("bad")
    good = col("pages") - col("bad")
    lower_bound = beta_lower_bound(bad, good, confidence)
    verdict = coalesce(
        matched_rule[1], when(lower_bound > max_bad_share, "block"), lit("allow")
    )
    return unpack_with_results(
        scored_df,
        "host",
        "path",
        rule=matched_rule[0],
        verdict=verdict,
        bad_share=bad / (bad + good),
        bad_share_bound=lower_bound,
    )


def compute_host_reputations(
    url_labels: DataFrame,
    multi_label_suffixes: Sequence[str],
    materialize: Materializer,
) -> DataFrame:
    """Compute the posterior of each ``site`` as ``pages`` and ``bad`` counts, including prior pseudo-counts.

    A bottom-up pass aggregates counts, discounted so that no large host dominates its domain. A top-down pass
    then derives each node's prior from its parent, excluding the node's own contribution to avoid double counting.
    """
    pages = col("pages")
    bad = col("bad")
    discount = col("discount")
    grouped_by_site = url_labels.select(*_parse_url("url"), bad).groupBy(
        _normalize_host(col("host")).alias("site")
    )
    nodes_df = _with_ancestors(
        grouped_by_site.agg(F.count(bad).alias("pages"), count_if(bad).alias("bad")),
        multi_label_suffixes,
    )
    levels = []
    for depth, parent_key in enumerate(HOST_LEVELS[1:], 1):
        nodes_df = materialize(nodes_df)
        prior_strength = _estimate_prior_strength(nodes_df, parent_key)
        children_df = nodes_df.withColumn(
            "discount",
            (prior_strength + 1) / (prior_strength + greatest(pages, lit(1))),
        )
        levels.append((children_df, parent_key, prior_strength))
        discounted_counts = [
            F.sum(pages * discount).alias("pages"),
            F.sum(bad * discount).alias("bad"),
        ]
        nodes_df = children_df.groupBy(*HOST_LEVELS[depth:]).agg(*discounted_counts)

    posteriors_df = nodes_df.withColumns({"pages": pages + 1, "bad": bad + 0.5})
    for children_df, parent_key, prior_strength in reversed(levels):
        parents_df = materialize(
            posteriors_df.select(
                parent_key, pages.alias("parent_pages"), bad.alias("parent_bad")
            )
        )
        other_pages = col("parent_pages") - pages * discount
        other_bad = col("parent_bad") - bad * discount
        prior_weight = prior_strength / (prior_strength + 1 + other_pages)
        joined_df = Dimension(parents_df, [parent_key]).attach_to(
            children_df, children_df.columns
        )
        posteriors_df = joined_df.withColumns(
            {
                "pages": pages + prior_weight * other_pages,
                "bad": bad + prior_weight * other_bad,
            }
        )
    return posteriors_df.select("site", "pages", "bad")


def _estimate_prior_strength(nodes_df: DataFrame, parent_key: str) -> float:
    """Estimate the beta prior's concentration (alpha + beta) from the variance between sibling nodes, using ANOVA."""
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    parent_stats_df = (
        nodes_df.filter(pages > 0)
        .groupBy(parent_key)
        .agg(
            F.count("*"),
            F.sum(pages),
            F.sum(bad),
            F.sum(bad * bad / pages),
            F.sum(pages * pages),
        )
        .toDF(parent_key, "children", "pages", "bad", "explained", "squares")
    )
    dof_between, ss_between, ss_within, dof_within, effective_size = (
        parent_stats_df.filter(col("children") > 1)
        .agg(
            F.sum(col("children") - 1),
            F.sum(col("explained") - bad * bad / pages),
            F.sum(bad - col("explained")),
            F.sum(pages - col("children")),
            F.sum(pages - col("squares") / pages),
        )
        .first()
    )
    if not dof_between or dof_within < 1 or ss_between + ss_within < 1e-9:
        return DEFAULT_PRIOR
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, WEAKEST_PRIOR), STRONGEST_PRIOR)
        if var_between > 0
        else STRONGEST_PRIOR
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's one-sided lower bound at ``confidence``, by Paulson's cube-root approximation (1942).

    If a parameter is too small for the approximation, the bound errs on the low side.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = (1 - a) ** 2 - z * z * a
    root = margin / ((1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * margin))
    return when(
        (a < 1) & (margin > 0), alpha * root**3 / (alpha * root**3 + beta)
    ).otherwise(0.0)


def _parse_url(url_col: str) -> list[Column]:
    host, path = (
        regexp_extract(null_to_empty(url_col), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, which could otherwise be used to bypass a host's reputation."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _with_ancestors(
    sites_df: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add the hierarchy levels above each ``site``. An IP address is its own domain and has an empty suffix."""

    def get_last_labels(count: Column | int) -> Column:
        return call_function("substring_index", col("site"), lit("."), lit(-count))

    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}, reverse=True
    )
    num_suffix_labels = coalesce(
        *(
            when(get_last_labels(count).isin(*multi_label_suffixes), count)
            for count in label_counts
        ),
        lit(1),
    )
    is_ip_address = col("site").rlike(r"^[\d.]+\z|^\[")
    domain = when(is_ip_address, col("site")).otherwise(
        get_last_labels(num_suffix_labels + 1)
    )
    suffix = when(is_ip_address, "").otherwise(get_last_labels(num_suffix_labels))
    return sites_df.withColumns({"domain": domain, "suffix": suffix, "web": lit("")})


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``url`` and ``bad`` flag of each page whose article text matches a labelled document.

    Texts are matched on their letters and digits only. A label is bad if it marks the text as low quality or toxic,
    and a text with multiple labels is bad if a majority of them are. Labels with neither value set are ignored.
    """

    def hash_text(text: Column, markup: str = "") -> Column:
        alphanumeric = regexp_replace(text, markup + r"[^\p{L}\p{N}]", "")
        return unhex(md5(alphanumeric)).alias("digest")

    bad_flags_df = labels.select(
        "doc_id", greatest(col("quality") == 0, col("toxic") == 1).alias("bad")
    )
    labelled_docs_df = documents.select("doc_id", hash_text(col("text"))).join(
        bad_flags_df, "doc_id"
    )
    majority_labels_df = store(
        labelled_docs_df.groupBy("digest").agg(
            (avg(col("bad").cast("int")) > 0.5).alias("bad")
        )
    )
    article = regexp_extract(
        "html", r"(?s)<article[^>]*>(?:<h1>.*?</h1>)?(.*)</article>", 1
    )
    page_hash = xxhash64(struct("*").dropFields("html").cast("string")).alias("page")
    page_digests_df = store(
        pages.select("url", page_hash, hash_text(article, markup=r"<[^<>]*>|&#?\w+;|"))
    )
    non_empty_df = majority_labels_df.filter(col("digest") != hash_text(lit("")))
    return (
        Dimension(non_empty_df, ["digest"])
        .attach_to(page_digests_df, ["page"])
        .select("url", "bad")
        .dropna(subset=["bad"])
    )
