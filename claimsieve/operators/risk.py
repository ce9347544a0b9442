"""Overclaim risk scoring for claims whose sales lines have not arrived yet."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions.codes import FREE_GOODS_CODE_PATTERN
from claimsieve.operators.claims import AUDIT_KEY
from claimsieve.operators.master import SchemeTerms
from claimsieve.operators.relational import hint_shuffle_hash, lookup, add_running_total
from claimsieve.sources.files import StoragePath
from claimsieve.sources.staging import materialize

# Distributor and scheme ids are target-encoded as their historical overclaim rate, so the number of
# weights stays small regardless of cardinality.
_TARGET_ENCODED_FIELDS = ("distributor_id", "scheme_code")
_FEATURES = {
    **{
        f"{field}_odds": f"ln({field}_share / (1 - {field}_share))"
        for field in _TARGET_ENCODED_FIELDS
    },
    "size": "log1p(amount)",
    "above_cap": "double((amount > cap) IS TRUE)",
    "limit_pressure": "IF(usage_limit > 0, day(ship_date) / 31 / usage_limit, 0)",
    "challengeable": f"""double((group_count > 0 AND scheme_end >= trunc(ship_date, 'month')
        AND scheme_code NOT ILIKE '{FREE_GOODS_CODE_PATTERN}') IS TRUE)""",
}

# Training uses out-of-fold counts to avoid target leakage. Scoring uses the counts from all folds.
_NUM_FOLDS = 5
_ALL_FOLDS = -1
# Smoothing pseudo-count, which shrinks the rate of an id with few claims towards the base rate.
_PRIOR_CLAIMS = 20


def label_claims(claims: DataFrame, rate_audit: DataFrame) -> DataFrame:
    """Return the positive claims with an `overclaimed` label derived from the rate audit."""
    labels = rate_audit.selectExpr(*AUDIT_KEY, "claimed > expected AS overclaimed")
    return (
        claims.where("amount > 0")
        .join(hint_shuffle_hash(labels), AUDIT_KEY, "left")
        .fillna(False, "overclaimed")
    )


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression over target-encoded ids and claim-level features.

    Attributes:
        records: Claim and overclaim counts for each distributor and scheme, used for target encoding.
        base_rate: The overall overclaim rate.
        intercept: The regression intercept.
        weights: The regression coefficient of each feature.
    """

    records: DataFrame
    base_rate: float
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, labelled: DataFrame, terms: SchemeTerms) -> RiskModel:
        """Train on audited claims. If either class is missing, the model always predicts the base rate."""
        claim_count, overclaim_count = labelled.selectExpr(
            "count(*)", "count_if(overclaimed)"
        ).first()
        base_rate = (overclaim_count + 1) / (claim_count + 2)
        with_folds = labelled.withColumn(
            "fold", F.expr(f"pmod(hash(invoice_id), {_NUM_FOLDS})")
        )
        out_of_fold_counts = materialize(
            _compute_out_of_fold_counts(with_folds), "track-records"
        )
        model = cls(
            out_of_fold_counts, base_rate, math.log(base_rate / (1 - base_rate)), {}
        )
        if not 0 < overclaim_count < claim_count:
            return model
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        features = model._with_features(with_folds, terms).select(
            "overclaimed", *_FEATURES
        )
        training_data = assembler.transform(materialize(features, "risk-features"))
        fitted = LogisticRegression(regParam=0.001, tol=1e-4).fit(
            training_data.selectExpr("features", "double(overclaimed) AS label")
        )
        return replace(
            model,
            intercept=fitted.intercept,
            weights=dict(zip(_FEATURES, fitted.coefficients.tolist())),
        )

    def score(self, claims: DataFrame, terms: SchemeTerms) -> DataFrame:
        """Add each positive claim's predicted `risk`, and its distributor's historical overclaim rate as `baseline`."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return self._with_features(
            claims.withColumn("fold", F.lit(_ALL_FOLDS)), terms
        ).select(
            *claims.columns,
            (1 / (1 + F.exp(-log_odds))).alias("risk"),
            F.expr(
                f"coalesce(distributor_id_overclaims / distributor_id_claims, {self.base_rate}D) AS baseline"
            ),
        )

    def save(self, path: str) -> None:
        """Save the model to the directory `path`."""
        self.records.write.parquet(f"{path}/records", mode="overwrite")
        params = {
            "base_rate": self.base_rate,
            "intercept": self.intercept,
            "weights": self.weights,
        }
        StoragePath(self.records.sparkSession, f"{path}/weights.json").write_text(
            json.dumps(params)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a model written by `save` from the directory `path`."""
        params = json.loads(StoragePath(spark, f"{path}/weights.json").read_text())
        return cls(spark.read.parquet(f"{path}/records"), **params)

    def _with_features(self, claims: DataFrame, terms: SchemeTerms) -> DataFrame:
        for field in _TARGET_ENCODED_FIELDS:
            counts = self.records.where(F.col("field") == field).selectExpr(
                f"id AS {field}",
                "fold",
                f"claims AS {field}_claims",
                f"overclaims AS {field}_overclaims",
            )
            rate = F.expr(
                f"""(coalesce({field}_overclaims, 0) + {_PRIOR_CLAIMS * self.base_rate}D)
                / (coalesce({field}_claims, 0) + {_PRIOR_CLAIMS})"""
            )
            claims = lookup(
                claims, hint_shuffle_hash(counts), [field, "fold"]
            ).withColumn(f"{field}_share", rate)
        features = {name: F.expr(formula) for name, formula in _FEATURES.items()}
        return lookup(
            claims, hint_shuffle_hash(terms.schemes()), "scheme_code"
        ).withColumns(features)


def area_under_roc(scored: DataFrame, *score_cols: str) -> DataFrame:
    """Compute the area under the ROC curve for each of `score_cols`, whose values range from 0 to 1.

    Returns one row per `score`, where `auc` is the probability that an overclaim ranks above a valid claim.
    Scores are ranked exactly, and a tie counts as half.
    """
    counts = (
        scored.unpivot("overclaimed", list(score_cols), "score", "value")
        .groupBy("score", "value")
        .agg(
            F.expr("double(count_if(overclaimed)) AS over"),
            F.expr("double(count_if(NOT overclaimed)) AS sound"),
        )
    )
    return (
        add_running_total(counts, ["score"], ["value"], F.col("sound"), "sound_so_far")
        .groupBy("score")
        .agg(
            F.expr(
                "try_divide(sum(over * (sound_so_far - sound / 2)), sum(over) * sum(sound)) AS auc"
            )
        )
    )


def _compute_out_of_fold_counts(labelled: DataFrame) -> DataFrame:
    """Count the out-of-fold `claims` and `overclaims` per `field`, `id` and `fold`."""
    return (
        labelled.unpivot(
            ["fold", "overclaimed"], list(_TARGET_ENCODED_FIELDS), "field", "id"
        )
        .groupBy("field", "id", F.expr("fold AS own_fold"))
        .agg(
            F.expr("count(*) AS claims"), F.expr("count_if(overclaimed) AS overclaims")
        )
        .withColumn(
            "fold",
            F.expr(
                f"explode(array_remove(sequence({_ALL_FOLDS}, {_NUM_FOLDS - 1}), own_fold))"
            ),
        )
        .groupBy("field", "id", "fold")
        .agg(F.expr("sum(claims) AS claims"), F.expr("sum(overclaims) AS overclaims"))
    )
