"""Error-bound tests for approximate results: sketches, the risk model and retailer segmentation."""

import numpy as np
import pandas as pd
import pytest

from claimsieve import AuditPlan, Inputs
from claimsieve.operators import risk, segments
from claimsieve.operators.claims import consolidate_claims
from claimsieve.queries import monitoring
from claimsieve.queries.definitions import with_definitions
from tests.builders import claim, make_df, collect_rows, write_tables
from tests.comparison import assert_tables_equal, run_sql


def compute_exact_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive_scores = scores[labels].to_numpy()[:, None]
    negative_scores = scores[~labels].to_numpy()
    return (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean()


@pytest.fixture(scope="module")
def many_claims_dir(tmp_path_factory):
    """Write enough claims per group to force the sketches to approximate, plus some edge-case rows."""
    amounts = np.random.default_rng(1).lognormal(4, 1.5, 40_000).round(2)
    ship_dates = ("2024-03-05", "2024-04-05")
    claims = [
        claim(f"I{n}", amount, ship_dates[n % 2], retailer_id=f"R{n % 15_001}")
        for n, amount in enumerate(amounts)
    ]
    edge_cases = [
        claim(amount=-1),
        claim(amount=None),
        claim(ship_date=None),
        claim(scheme_code=None),
    ]
    edge_cases += [claim(scheme_code="lone", retailer_id=None, distributor_id=None)] * 2
    return write_tables(tmp_path_factory.mktemp("many"), claims=claims + edge_cases)


def test_approx_scheme_reach_is_within_five_percent(spark, many_claims_dir):
    exact_counts = run_sql(
        """SELECT scheme_code, coalesce(period, 'all'), count(*),
            count(DISTINCT retailer_id), count(DISTINCT invoice_id)
        FROM (SELECT *, strftime(ship_date, '%Y%m') AS period FROM claims)
        WHERE amount > 0 AND scheme_code IS NOT NULL AND period IS NOT NULL
        GROUP BY scheme_code, ROLLUP (period) ORDER BY 1, 2""",
        many_claims_dir,
    )
    estimates = collect_rows(monitoring.approx_scheme_reach(spark, many_claims_dir))
    for estimate, expected in zip(
        estimates, zip(*exact_counts.to_pydict().values()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, many_claims_dir):
    groups = run_sql(
        """SELECT strftime(ship_date, '%Y%m'), distributor_id, list(amount::DOUBLE ORDER BY amount) AS amounts
        FROM claims WHERE amount > 0 AND ship_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST""",
        many_claims_dir,
    )
    estimates = collect_rows(monitoring.approx_claim_quantiles(spark, many_claims_dir))
    for (_, _, count, *quantiles, max_amount), amounts in zip(
        estimates, groups["amounts"].to_pylist(), strict=True
    ):
        assert (count, max_amount) == (len(amounts), amounts[-1])
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.array(amounts) == quantile) + 1
            assert np.abs(ranks - probability * count).min() <= 0.002 * count + 1


def test_risk_model_outperforms_distributor_baseline_on_holdout_month(
    spark, sample_dir, warehouse
):
    labels_sql = """SELECT period, invoice_id, scheme_code, ship_date, distributor_id,
            claimed > expected IS TRUE AS overclaimed
        FROM consolidate_claims LEFT JOIN rate_audit USING (period, invoice_id, scheme_code, ship_date)
        WHERE amount > 0"""
    claims = run_sql(with_definitions(labels_sql, "rate_audit"), sample_dir).to_pandas()
    train = claims[claims.period < "202404"]
    holdout = claims[claims.period >= "202404"]
    overclaim_rates = train.groupby("distributor_id").overclaimed.mean()
    baseline_auc = compute_exact_auc(
        holdout.overclaimed,
        holdout.distributor_id.map(overclaim_rates).fillna(train.overclaimed.mean()),
    )

    scored_df = monitoring.predict_overclaim_risk(
        spark, sample_dir, warehouse=warehouse.root
    )
    scores = scored_df.toPandas()
    assert len(scores) == len(holdout) == len(scores.merge(holdout))
    assert scores.risk.between(0, 1).all()
    auc = compute_exact_auc(scores.overclaimed, scores.risk)
    assert auc > baseline_auc + 0.1
    assert risk.area_under_roc(scored_df, "risk").first().auc == pytest.approx(
        auc, abs=0.001
    )

    # The saved model reproduces the risk scores using only the claims and the scheme master.
    plan = AuditPlan(Inputs(spark, sample_dir))
    model = risk.RiskModel.load(spark, warehouse.path("wrong_rate_model"))
    rescored_df = model.score(
        plan.claims.where("amount > 0 AND period >= '202404'"), plan.rate_terms
    )
    assert_tables_equal(
        rescored_df.select(scored_df.drop("overclaimed").columns),
        scored_df.drop("overclaimed").toArrow(),
    )


def test_risk_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, claims=[claim(distributor_id=None, scheme_end=None)]
    )
    assert collect_rows(
        monitoring.predict_overclaim_risk(spark, data_dir), "overclaimed", "risk"
    ) == [(False, 0.5)]


def test_segment_inertia_does_not_exceed_amount_quintile_baseline(spark, sample_dir):
    retailers_df = monitoring.segment_retailers(spark, sample_dir)
    profiles_sql = """SELECT retailer_id, count(*) FILTER (amount > 0) AS claim_count,
            sum(amount) FILTER (amount > 0) AS claimed,
            least(-sum(least(amount, 0))::DOUBLE / claimed::DOUBLE, 1) AS reversed_share
        FROM consolidate_claims WHERE retailer_id IS NOT NULL GROUP BY 1 HAVING claim_count > 0"""
    assert_tables_equal(
        retailers_df.drop("segment"),
        run_sql(with_definitions(profiles_sql, "consolidate_claims"), sample_dir),
    )

    profiles = (
        retailers_df.toPandas()
        .astype({"claimed": float})
        .sort_values(["claimed", "retailer_id"])
    )
    features = np.column_stack(
        [
            np.log1p(profiles.claim_count),
            np.log1p(profiles.claimed),
            profiles.reversed_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    clusters = profiles.segment.to_numpy()
    quintiles = np.arange(len(profiles)) * 5 // len(profiles)
    assert (
        compute_squared_distances(clusters).argmin(axis=1) == clusters
    ).mean() >= 0.95
    assert (
        np.choose(clusters, compute_squared_distances(clusters).T).sum()
        <= np.choose(quintiles, compute_squared_distances(quintiles).T).sum()
    )


@pytest.mark.parametrize("retailers", [0, 3])
def test_identical_retailer_profiles_share_a_segment(spark, retailers):
    claims_df = make_df(
        spark, "claims", [claim(f"I{n}", retailer_id=f"R{n}") for n in range(retailers)]
    )
    profiles_df = segments.retailer_profiles(consolidate_claims(claims_df))
    assert (
        collect_rows(segments.segment_retailers(profiles_df), "segment")
        == [(0,)] * retailers
    )
