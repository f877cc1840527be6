"""Thresholds for risk tiers, quality flags and audit screens."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Thresholds for the reliability rules. Prices are in US dollars and bands are inclusive.

    Attributes:
        peg_price: Target price of a stablecoin.
        depeg_distance: Absolute distance from the peg above which a stablecoin is off-peg.
        drift_pct: Percentage deviation above which the peg monitor reports drift.
        off_peg_pct: Percentage deviation above which the peg monitor reports a depeg.
        stable_window: Number of latest snapshots per coin used for stablecoin detection.
        stable_min_snapshots: Minimum number of snapshots required to classify a stablecoin.
        stable_price_band: Allowed range for every price in the detection window.
        stable_mean_band: Allowed range for the mean price of the detection window.
        large_cap_rank: Maximum rank classified as large-cap.
        mid_cap_rank: Maximum rank classified as mid-cap.
        high_turnover: Ratio of daily volume to market cap above which a coin needs review.
        extreme_turnover: Turnover ratio above which wash trading is likely.
        flag_unlabelled_turnover: Whether the turnover flags apply to unlabelled coins.
        recent_listing_days: Coins first seen fewer than this many days ago are flagged as new.
        low_history_snapshots: Coins with fewer snapshots than this are flagged as low history.
        history_days: Days of price history shown in charts and inspection cards.
        dominance_symbol: Ticker whose market share is reported as a headline metric.
    """

    peg_price: float = 1.0
    depeg_distance: float = 0.03
    drift_pct: float = 1.0
    off_peg_pct: float = 3.0
    stable_window: int = 24
    stable_min_snapshots: int = 3
    stable_price_band: tuple[float, float] = (0.95, 1.05)
    stable_mean_band: tuple[float, float] = (0.97, 1.03)
    large_cap_rank: int = 50
    mid_cap_rank: int = 200
    high_turnover: float = 2.0
    extreme_turnover: float = 5.0
    flag_unlabelled_turnover: bool = False
    recent_listing_days: int = 7
    low_history_snapshots: int = 24
    history_days: int = 7
    dominance_symbol: str = "BTC"


DEFAULT_RULES = Rules()

# IDs of the coins that SEC/CFTC Release 33-11412 classifies as digital commodities.
DEFAULT_REGULATED_COINS = (
    "bitcoin",
    "ethereum",
    "solana",
    "ripple",
    "cardano",
    "chainlink",
    "polkadot",
    "avalanche-2",
    "stellar",
    "hedera-hashgraph",
    "litecoin",
    "dogecoin",
    "shiba-inu",
    "tezos",
    "bitcoin-cash",
    "aptos",
)
