"""URL filtering by rules and by empirical-Bayes host reputation, in SQL alone.

A host's share of bad pages has a beta prior. Its mean comes from the other hosts of the same registered domain, the
domain's from the other domains under its suffix, and the suffix's from all other suffixes. How firmly a prior holds
is estimated for each level from how much its members really differ. A host is blocked when even the lower bound of
its posterior share is too high, so a few bad pages do not condemn a host, while a new host of a bad domain starts
out blocked.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemtally.functions.sql import aliased_exprs, is_in, quoted, total
from gemtally.llm.frames import attach, materialize
from gemtally.operators.joins import fits_broadcast

# Common public suffixes of more than one label. Callers may pass the whole Public Suffix List.
COMPOUND_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.za",
    ),
    *(
        "com.ar",
        "com.au",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "blogspot.com",
        "github.io",
    ),
)
# The least and the most pages that the prior of one level may be worth.
PRIOR_PAGES = (2.0, 1_000.0)
MAX_LOOKUP_BYTES = 32 * 2**20


class UrlRule(NamedTuple):
    """The ``verdict``, allow or block, on a host and its subdomains for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    *,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """One row for each ``site`` of ``pages`` (``page_id``, ``url``): its host without user, port or final dot.

    ``outcomes`` has ``page_id`` and the flag ``is_bad``. The result counts the site's ``pages``, those ``labelled``
    and those ``bad``. ``bad_share`` is the posterior mean, and ``bad_share_low`` the bound that the true share exceeds
    with ``confidence``, which must be above one half.

    A page is unlabelled if its id or outcome is null or missing, and bad if any of its outcomes is. Repeated pages
    count as often as they come. Pages without a host form the site ''. Other columns are ignored.
    """
    verdicts = outcomes.groupBy("page_id").agg(
        *aliased_exprs(is_bad="max(boolean(is_bad))")
    )
    located = _parse_urls(pages).select("page_id", "site")
    # Only labelled pages take part in the join, which so needs neither null ids nor an outer side.
    visits = located.selectExpr(
        "site", "1 AS pages", "boolean(NULL) AS is_bad"
    ).unionByName(
        located.join(verdicts, "page_id").selectExpr("site", "0 AS pages", "is_bad")
    )
    counts = visits.groupBy("site").agg(
        *aliased_exprs(
            pages="sum(pages)", labelled="count(is_bad)", bad="count_if(is_bad)"
        )
    )
    sites = materialize(_add_domain_and_suffix(counts, suffixes))
    domains = _aggregate_label_counts(sites, "domain", "suffix")
    tops = _aggregate_label_counts(
        domains.selectExpr("*", "'' AS web"), "suffix", "web"
    )
    web = _aggregate_label_counts(tops, "web").selectExpr(
        "*", "0.5D AS prior_share", "1D AS prior_pages"
    )

    priors = web
    for members, key, parent in (
        (tops, "suffix", "web"),
        (domains, "domain", "suffix"),
        (sites, "site", "domain"),
    ):
        priors = _add_beta_priors(members, priors, key, parent)
    posterior = priors.selectExpr(
        "*",
        "bad + prior_pages * prior_share AS alpha",
        "labelled - bad + prior_pages * (1 - prior_share) AS beta",
    )
    shares = aliased_exprs(
        bad_share="alpha / (alpha + beta)",
        bad_share_low=_beta_lower_quantile_sql(confidence),
    )
    return posterior.select(
        "site", "domain", "suffix", "pages", "labelled", "bad", *shares
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = 0.5,
) -> DataFrame:
    """For each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and its site's reputation.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z folded; the path goes on up to ``?`` or
    ``#``. Both are empty for a null url or one without ``://``. The longest fitting rule decides, and of equally long
    ones a blocking one. Without a rule, a page is blocked if ``bad_share_low`` of its site in ``reputation`` exceeds
    ``max_bad_share``; a site that is not listed there is allowed. Repeated rows and null ids come out as they went
    in, a url of any length is read whole, no rows give none, and other columns are ignored.
    """
    rule = F.lit(None).cast("string")
    verdict = F.when(F.col("bad_share_low") > max_bad_share, "block")
    fitting = [
        F.when(
            F.expr(_rule_match_sql(each)),
            F.struct(F.lit(each.host + each.path), F.lit(each.verdict)),
        )
        for each in sorted(
            rules,
            key=lambda each: (-len(each.host + each.path), each.verdict != "block"),
        )
    ]
    if fitting:
        rule = F.coalesce(*fitting)["col1"]
        verdict = F.coalesce(F.coalesce(*fitting)["col2"], verdict)
    known = reputation.select("site", "pages", "bad_share", "bad_share_low")
    rated = _join_lookup(
        _parse_urls(pages),
        known,
        "site",
        weight="pages",
        spread_by="page_id, path",
        how="left",
    )
    decision = [
        rule.alias("rule"),
        F.coalesce(verdict, F.lit("allow")).alias("verdict"),
    ]
    return rated.select(
        "page_id", "host", "path", *decision, "bad_share", "bad_share_low"
    )


def _beta_lower_quantile_sql(confidence: float) -> str:
    """Of the beta distribution in ``alpha`` and ``beta``, by Paulson's (1942) cube-root approximation.

    That needs shapes of a half or more. A smaller ``beta`` is raised and a smaller ``alpha`` gives 0; both err low.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = "greatest(beta, 0.5D)"
    a = "least(1 / (9 * alpha), 1)"
    b = f"(1 / (9 * {beta}))"
    room = f"greatest(pow(1 - {a}, 2) - {z * z}D * {a}, 0)"
    root = f"{room} / ((1 - {a}) * (1 - {b}) + {z}D * sqrt({b} * {room} + pow(1 - {b}, 2) * {a}))"
    return f"1 - {beta} / (alpha * pow({root}, 3) + {beta})"


def _rule_match_sql(rule: UrlRule) -> str:
    return f"endswith(concat('.', host), {quoted('.' + rule.host)}) AND startswith(path, {quoted(rule.path)})"


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    folded = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parts = pages.select("page_id", folded.alias("host"), path.alias("path"))
    return parts.withColumn(
        "site", F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    )


def _add_domain_and_suffix(sites: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add the public ``suffix`` and the registered ``domain``. An IP address is its own domain, under the suffix ''."""
    suffix_labels = "1"
    for labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        listed = is_in(
            f"substring_index(site, '.', -{labels})",
            (s for s in suffixes if s.count(".") + 1 == labels),
        )
        suffix_labels = f"if({listed}, {labels}, {suffix_labels})"
    is_address = "site RLIKE " + quoted(r"^(\[.*|[\d.]+)$")
    return sites.selectExpr(
        "*",
        f"if({is_address}, site, substring_index(site, '.', -1 - {suffix_labels})) AS domain",
        f"if({is_address}, '', substring_index(site, '.', -{suffix_labels})) AS suffix",
    )


def _aggregate_label_counts(members: DataFrame, *keys: str) -> DataFrame:
    return materialize(
        members.groupBy(*keys).agg(
            *aliased_exprs(members="count(*)", labelled="sum(labelled)", bad="sum(bad)")
        )
    )


def _join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    weight: str,
    spread_by: str,
    how: str,
) -> DataFrame:
    if fits_broadcast(lookup, MAX_LOOKUP_BYTES):
        return facts.join(F.broadcast(lookup), key, how)
    return attach(facts, lookup, key, weight=weight, spread_by=spread_by, how=how)


def _add_beta_priors(
    members: DataFrame, parents: DataFrame, key: str, parent: str
) -> DataFrame:
    """Give each member a beta prior of mean ``prior_share``, worth ``prior_pages`` pages.

    It is the parent's prior updated by the member's siblings, so no page counts twice. It is only as firm as both
    that evidence and the likeness of the level's members allow.
    """
    family = ("members", "labelled", "bad", "prior_share", "prior_pages")
    above = parents.select(
        parent, *(F.col(name).alias(f"parent_{name}") for name in family)
    )
    joined = _join_lookup(
        members, above, parent, weight="parent_members", spread_by=key, how="inner"
    )
    evidence = "(parent_prior_pages + parent_labelled - labelled)"
    priors = aliased_exprs(
        prior_share=f"(parent_prior_pages * parent_prior_share + parent_bad - bad) / {evidence}",
        prior_pages=f"1 / (1 / {_estimate_concentration(joined)}D + 1 / {evidence})",
    )
    return materialize(joined.select(*members.columns, *priors))


def _estimate_concentration(members: DataFrame) -> float:
    """Alpha plus beta of the beta distribution from which the members draw their shares, by the method of moments."""
    terms = members.filter("labelled > 0").selectExpr(
        "labelled",
        "bad",
        "parent_bad / parent_labelled AS share",
        "labelled * share * (1 - share) * (1 - labelled / parent_labelled) AS by_chance",
    )
    excess, scale = terms.selectExpr(
        total("pow(bad - labelled * share, 2) - by_chance"),
        total("by_chance * (labelled - 1)"),
    ).first()
    least, most = PRIOR_PAGES
    return min(max(scale / excess - 1, least), most) if excess > 0 else most
