"""Hierarchical empirical Bayes estimates of document flaw rates per host and per path within a host.

Rates follow a beta-binomial hierarchy. Host rates are shrunk toward the global rate, and path rates toward their
host's rate. The prior strength, in pseudo-documents, is estimated from between-site variance by the method of moments.
A site with few documents therefore falls back to its parent's rate, as do all sites if there is no overdispersion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.steps import stored
from tillhouse.operators.joins import lookup_join

MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return the lowercase host without `www.` and the first directory of the path. Both are null for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _smoothed_rate(
    n_flawed: Column, n_docs: Column, parent_rate: Column, strength: float
) -> Column:
    return (n_flawed + strength * parent_rate) / (n_docs + strength)


def _estimate_prior_strength(
    n_docs: Column, n_flawed: Column, n_parent_docs: Column, n_parent_flawed: Column
) -> Column:
    """Build an aggregate that estimates prior strength, in documents, from the sites' excess chi-square statistic."""
    rate = n_parent_flawed / n_parent_docs
    dof_correction = 1 - n_docs / n_parent_docs
    variance = rate * (1 - rate) * dof_correction
    excess = F.sum((n_flawed - n_docs * rate) ** 2 / n_docs - variance)
    strength = F.when(
        excess > 0, F.sum((n_docs - 1) * variance) / excess - 1
    ).otherwise(MAX_STRENGTH)
    return F.least(F.greatest(strength, F.lit(MIN_STRENGTH)), F.lit(MAX_STRENGTH))


class SitePriors:
    """Per-site flaw rates, fitted on rows with `host`, `site` and one column in [0, 1] per flaw.

    `site` identifies the host and path combined. Both keys must be non-null.
    """

    def __init__(self, rows: DataFrame, flaws: Sequence[str]):
        site_sums = (F.sum(flaw).alias(f"site_{flaw}") for flaw in flaws)
        sites = stored(
            rows.groupBy("host", "site").agg(
                F.count("*").alias("site_documents"), *site_sums
            )
        )
        metrics = ("documents", *flaws)
        hosts = stored(
            sites.groupBy("host").agg(
                *(F.sum(f"site_{name}").alias(f"host_{name}") for name in metrics)
            )
        )
        self._sites = stored(lookup_join(sites, hosts, "host").drop("host"))
        self._total = dict(
            zip(
                metrics,
                (value or 0 for value in hosts.drop("host").groupBy().sum().first()),
            )
        )

        def host_strength_expr(flaw: str) -> Column:
            global_totals = F.lit(self._total["documents"]), F.lit(self._total[flaw])
            return _estimate_prior_strength(
                F.col("host_documents"), F.col(f"host_{flaw}"), *global_totals
            ).alias(flaw)

        def path_strength_expr(flaw: str) -> Column:
            columns = "site_documents", f"site_{flaw}", "host_documents", f"host_{flaw}"
            return _estimate_prior_strength(*map(F.col, columns)).alias(flaw)

        self.host_strength = hosts.agg(*map(host_strength_expr, flaws)).first().asDict()
        self.path_strength = (
            self._sites.agg(*map(path_strength_expr, flaws)).first().asDict()
        )

    def with_site_totals(self, rows: DataFrame) -> DataFrame:
        """Add the site and host totals required by `prior`, joining on `site`."""
        return lookup_join(rows, self._sites, "site")

    def prior(self, flaw: str) -> Column:
        """Return the smoothed leave-one-out site rate for a row that was in the training data."""
        row_value = F.col(flaw)
        rate = (self._total[flaw] - row_value + 0.5) / max(self._total["documents"], 1)
        for level, strengths in (
            ("host", self.host_strength),
            ("site", self.path_strength),
        ):
            n_other_flawed = F.greatest(F.col(f"{level}_{flaw}") - row_value, F.lit(0))
            rate = _smoothed_rate(
                n_other_flawed, F.col(f"{level}_documents") - 1, rate, strengths[flaw]
            )
        return rate
