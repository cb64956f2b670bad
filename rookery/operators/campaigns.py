"""Greedy maximum coverage: select accounts that together reach the most interested users."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bit_or, coalesce, col, count, desc, expr, when

from rookery.functions.numeric import id_bitmask
from rookery.functions.vectors import elementwise
from rookery.model import INTEREST_THRESHOLD, TOPICS
from rookery.operators.profiles import profile_interests
from rookery.operators.structure import distinct_non_loop_edges
from rookery.plans.checkpoints import materialize
from rookery.plans.ordering import top_k_per_group
from rookery.plans.skew import skew_join

# Number of candidates whose marginal gains are kept current; each uses one bit of a user's bitmask.
_CONTENDERS = 63
_SCHEMA = "topic string, place int, user_id bigint, audience bigint, gained bigint, covered bigint"


@dataclass
class _CampaignState:
    """One topic's selected accounts and its top candidates as of the last full recomputation."""

    picks: list[tuple] = field(default_factory=list)
    leaders: list[Row] = field(default_factory=list)
    picked_bits: int = 0

    def followee_bit(self) -> Column:
        return id_bitmask(
            "followee", [account.followee for account in self.leaders[:_CONTENDERS]]
        )

    def pick(self, gains: Sequence[int]) -> bool:
        """Select the best candidate, or return False if an untracked account might outrank it."""
        candidates = self.leaders[:_CONTENDERS]
        untracked = self.leaders[_CONTENDERS:]
        best_idx = min(
            range(len(candidates)), key=lambda i: (-gains[i], candidates[i].followee)
        )
        account = candidates[best_idx]
        gain = gains[best_idx]
        if any(
            (-other.gain, other.followee) < (-gain, account.followee)
            for other in untracked
        ):
            return False
        covered = gain + (self.picks[-1][-1] if self.picks else 0)
        rank = len(self.picks) + 1
        self.picks.append(
            (account.topic, rank, account.followee, account.audience, gain, covered)
        )
        self.picked_bits |= 1 << best_idx
        return True


def campaign_accounts(
    edges: DataFrame,
    profiles: DataFrame,
    k: int = 50,
    threshold: float = INTEREST_THRESHOLD,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Greedily select up to `k` accounts per topic by newly covered interested followers.

    Returns `(topic, place, user_id, audience, gained, covered)`. Ties go to the lower id, and
    selection stops when no account adds coverage. Marginal gains never increase (lazy greedy;
    Minoux, 1978), so between full passes over the edges, accounts are selected from a small table
    of bitmasks recording which top candidates each user follows.
    """
    interests = profile_interests(profiles, threshold, topics)
    interested = interests.selectExpr("user_id AS follower", "topic")
    uncovered = materialize(
        skew_join(
            distinct_non_loop_edges(edges), interested, "follower", skewed_like=edges
        )
    )
    audiences = materialize(
        uncovered.groupBy("topic", "followee").agg(count("*").alias("audience"))
    )
    campaigns = {topic: _CampaignState() for topic in topics}
    while active := _compute_marginal_gains(uncovered, audiences, campaigns, k):
        bit = _lookup_by_topic(
            {topic: campaign.followee_bit() for topic, campaign in active.items()}
        )
        by_user = uncovered.filter(bit != 0).groupBy("topic", "follower")
        masks = materialize(by_user.agg(bit_or(bit).alias("mask")))
        _select_from_top_candidates(
            materialize(masks.groupBy("topic", "mask").count()), active, k
        )
        covered = masks.filter(_is_covered(active))
        uncovered = materialize(
            uncovered.join(covered, ["topic", "follower"], "left_anti")
        )
    picks = [pick for campaign in campaigns.values() for pick in campaign.picks]
    return edges.sparkSession.createDataFrame(picks, _SCHEMA)


def _compute_marginal_gains(
    uncovered: DataFrame,
    audiences: DataFrame,
    campaigns: dict[str, _CampaignState],
    k: int,
) -> dict[str, _CampaignState]:
    """Refresh each unfinished campaign's top candidates and return the campaigns that have any."""
    for campaign in campaigns.values():
        campaign.leaders, campaign.picked_bits = [], 0
    is_unfinished = col("topic").isin(
        [t for t, c in campaigns.items() if len(c.picks) < k]
    )
    gains = (
        uncovered.filter(is_unfinished)
        .groupBy("topic", "followee")
        .agg(count("*").alias("gain"))
    )
    candidates = top_k_per_group(
        gains, ["topic"], _CONTENDERS + 1, desc("gain"), "followee"
    )
    for row in (
        candidates.join(audiences, ["topic", "followee"]).orderBy("place").collect()
    ):
        campaigns[row.topic].leaders.append(row)
    return {
        topic: campaign for topic, campaign in campaigns.items() if campaign.leaders
    }


def _select_from_top_candidates(
    mask_counts: DataFrame, active: dict[str, _CampaignState], k: int
) -> None:
    gains = expr(elementwise("sum(count * getbit(mask, {i}))", _CONTENDERS))
    while active:
        gain_rows = (
            mask_counts.filter(~_is_covered(active))
            .groupBy("topic")
            .agg(gains)
            .collect()
        )
        active = {
            topic: active[topic]
            for topic, topic_gains in gain_rows
            if active[topic].pick(topic_gains) and len(active[topic].picks) < k
        }


def _is_covered(active: dict[str, _CampaignState]) -> Column:
    """Return whether `mask` includes a selected account, or null for inactive topics."""
    picked_mask = _lookup_by_topic(
        {topic: expr(f"{c.picked_bits}L") for topic, c in active.items()}
    )
    return col("mask").bitwiseAND(picked_mask) != 0


def _lookup_by_topic(values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("topic") == topic, value) for topic, value in values.items())
    )
