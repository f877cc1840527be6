"""Classification job and its verification report."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.times import utc_now
from coinassay.jobs.publish import (
    publish_analytics,
    refresh_published_views,
    write_release,
)
from coinassay.operators import reports
from coinassay.operators.audit import stack, table_counts
from coinassay.operators.classify import (
    detect_stablecoins,
    merge_stablecoins,
    seed_regulated,
)
from coinassay.sources.scratch import materialize
from coinassay.sources.store import Store


@dataclass(frozen=True)
class ClassificationResult:
    """Inputs and outputs of a classification run. `detected` includes coins that remain Tier 1."""

    regulated: DataFrame
    detected: DataFrame
    labels: DataFrame
    view: DataFrame
    rules: Rules


def classify(
    store: Store,
    regulated: DataFrame,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> ClassificationResult:
    """Merge regulated coins and detected stablecoins into the labels, then publish the view.

    The label table is replaced atomically, so an interrupted write leaves the old labels intact.
    """
    labelled_at = as_of or utc_now()
    store.label_table.create_if_absent()
    detected_df = materialize(detect_stablecoins(store.snapshots(), rules))
    seeded_df = seed_regulated(store.labels(), regulated, labelled_at)
    store.label_table.replace(merge_stablecoins(seeded_df, detected_df, labelled_at))
    refresh_published_views(store)
    analytics_df = publish_analytics(store, as_of, rules)
    return ClassificationResult(
        regulated, detected_df, store.labels(), analytics_df, rules
    )


def write_classification_report(
    run: ClassificationResult, folder: str
) -> dict[str, DataFrame]:
    """Write a run's label, tier and flag `counts` and its `off_peg` stablecoins to `folder`."""
    analytics_df = materialize(run.view)
    sections = {
        "labels": table_counts(
            {"regulated": run.regulated, "detected": run.detected, "total": run.labels}
        ),
        "tier": reports.tier_counts(analytics_df).select("tier_display", "n_coins"),
        "flag": reports.flag_counts(analytics_df).select("flag", "n_coins"),
    }
    counts_df = stack(
        {name: df.toDF("item", "n") for name, df in sections.items()}, "section"
    )
    off_peg_df = reports.depeg_report(analytics_df, run.rules)
    return write_release(folder, {"counts": counts_df, "off_peg": off_peg_df})
