"""Detection of accounts that inflate (push) or deflate (sink) item ratings, and removal of their ratings.

Two patterns are tested in both directions, using a log-likelihood ratio against honest behavior:

* `one_sided`: an account gives the maximum (or minimum) rating regardless of the item, far more often than
  even a very generous (or harsh) user would, given how other users rate the same items.
* `campaign`: an item's share of maximum (or minimum) ratings on one day is anomalous compared with its
  other days. This detects throwaway accounts, which have too few ratings to be flagged individually.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from tasteloom.functions.scalars import to_utc_date
from tasteloom.operators.audits import MAX_RATING, MIN_RATING
from tasteloom.operators.ratings import (
    PAIR_KEYS,
    compute_item_means,
    filter_valid_ratings,
)
from tasteloom.primitives.joins import lookup_join
from tasteloom.session import checkpoint

_PUSH, _SINK = 1, -1


@dataclass(frozen=True)
class ManipulationSettings:
    """Model parameters and thresholds for manipulation detection.

    An attacker is assumed to give the extreme rating with probability `attacker_share`, and an honest user with
    up to `honest_odds` times the item's baseline odds. An item's baseline share is smoothed with `prior_ratings`
    pseudo-ratings at the global share. A campaign day must reach `campaign_lift` times the baseline, so that most
    accounts giving that rating on that day are part of the campaign. Evidence thresholds are natural logarithms
    of likelihood ratios: 7 is about 1,000 to 1.
    """

    attacker_share: float = 0.97
    honest_odds: float = 5.0
    prior_ratings: float = 10.0
    account_evidence: float = 7.0
    campaign_lift: float = 4.0
    campaign_evidence: float = 20.0


def find_suspect_accounts(
    ratings: DataFrame, settings: ManipulationSettings = ManipulationSettings()
) -> DataFrame:
    """Return one row per suspect `user_id` with its strongest finding.

    A finding has the `direction` (push or sink), the `pattern` and its `evidence`, the account's `n_items`,
    `n_extreme` (its extreme ratings in that direction), and its `mean_deviation` from other raters.
    Ratings are deduplicated by user and item, so repeats affect neither the evidence nor the baseline.
    """
    votes = checkpoint(_flag_extreme_ratings(ratings, settings))
    p_honest = expr(
        f"usual * {settings.honest_odds}d / (1 - usual + usual * {settings.honest_odds}d)"
    )
    log_likelihood_ratio = when(
        col("extreme") == 1, log(settings.attacker_share) - F.log(p_honest)
    ).otherwise(least(log(1 - settings.attacker_share) - F.log(1 - p_honest), lit(0.0)))
    accounts = (
        lookup_join(
            votes, _detect_campaigns(votes, settings), ["item_id", "direction", "day"]
        )
        .groupBy("user_id", "direction")
        .agg(
            F.sum(log_likelihood_ratio).alias("one_sided"),
            F.max(when(col("extreme") == 1, col("campaign"))).alias("campaign"),
            count("*").alias("n_items"),
            F.sum("extreme").alias("n_extreme"),
            avg("deviation").alias("mean_deviation"),
        )
        .filter((col("one_sided") >= settings.account_evidence) | isnotnull("campaign"))
    )
    finding = struct(
        greatest("one_sided", "campaign").alias("evidence"),
        when(col("direction") == _PUSH, "push").otherwise("sink").alias("direction"),
        when(col("campaign") > col("one_sided"), "campaign")
        .otherwise("one_sided")
        .alias("pattern"),
        "n_items",
        "n_extreme",
        "mean_deviation",
    )
    strongest = (
        accounts.groupBy("user_id")
        .agg(F.max(finding).alias("finding"))
        .select("user_id", "finding.*")
    )
    return strongest.select(
        "user_id",
        "direction",
        "pattern",
        "evidence",
        "n_items",
        "n_extreme",
        "mean_deviation",
    )


def exclude_accounts(ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter out ratings from the given `user_id`s, for use before computing means, neighborhoods or models."""
    return lookup_join(
        ratings, accounts.select("user_id").distinct(), "user_id", "left_anti"
    )


def compute_trusted_item_means(ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each item's `n_ratings` and `mean_rating`, plus `n_removed` and `trusted_mean` excluding `accounts`."""
    trusted = compute_item_means(exclude_accounts(ratings, accounts)).selectExpr(
        "item_id", "n_ratings AS n_trusted", "mean_rating AS trusted_mean"
    )
    joined = compute_item_means(ratings).join(trusted, "item_id", "left")
    return joined.selectExpr(
        "item_id",
        "n_ratings",
        "mean_rating",
        "n_ratings - zeroifnull(n_trusted) AS n_removed",
        "trusted_mean",
    )


def _flag_extreme_ratings(
    ratings: DataFrame, settings: ManipulationSettings
) -> DataFrame:
    """Return one row per latest rating and direction, with an `extreme` flag and the item's baseline share, `usual`."""
    latest = checkpoint(
        filter_valid_ratings(ratings)
        .groupBy(PAIR_KEYS)
        .agg(
            max_by("rating", "seq").alias("rating"),
            max_by(unix_date(to_utc_date("rated_at")), "seq").alias("day"),
        )
    )
    is_extreme = expr(
        f"int(if(direction = {_PUSH}, rating >= {MAX_RATING}, rating <= {MIN_RATING}))"
    )
    votes = latest.withColumn("direction", explode(lit([_PUSH, _SINK]))).withColumn(
        "extreme", is_extreme
    )
    item_stats = votes.groupBy("item_id", "direction").agg(
        count("*").alias("item_votes"),
        F.sum("extreme").alias("item_extremes"),
        F.sum("rating").alias("item_sum"),
    )
    global_shares = item_stats.groupBy("direction").agg(
        expr("(sum(item_extremes) + 1) / (sum(item_votes) + 2) AS overall")
    )
    smoothed = item_stats.join(broadcast(global_shares), "direction").withColumns(
        {
            "prior_votes": col("item_votes") + settings.prior_ratings,
            "prior_extremes": col("item_extremes")
            + settings.prior_ratings * col("overall"),
        }
    )
    return lookup_join(votes, smoothed, ["item_id", "direction"]).selectExpr(
        *votes.columns,
        "prior_votes",
        "prior_extremes",
        "(prior_extremes - extreme) / (prior_votes - 1) AS usual",
        "rating - try_divide(item_sum - rating, item_votes - 1) AS deviation",
    )


def _detect_campaigns(votes: DataFrame, settings: ManipulationSettings) -> DataFrame:
    """Return the days on which an item's share of extreme ratings far exceeds its other days, with the evidence."""
    daily_stats = (
        votes.filter(isnotnull("day"))
        .groupBy("item_id", "direction", "day")
        .agg(
            count("*").alias("n_votes"),
            avg("extreme").alias("share"),
            expr(
                "(max(prior_extremes) - sum(extreme)) / (max(prior_votes) - count(*)) AS usual"
            ),
        )
    )
    kl_divergence = expr(
        "share * ln(share / usual) + if(share < 1, (1 - share) * ln((1 - share) / (1 - usual)), 0)"
    )
    return (
        daily_stats.filter(col("share") >= settings.campaign_lift * col("usual"))
        .select(
            "item_id",
            "direction",
            "day",
            (col("n_votes") * kl_divergence).alias("campaign"),
        )
        .filter(col("campaign") >= settings.campaign_evidence)
    )
