"""Stay analysis jobs: hotel and destination congestion, and correlations with visitors' booking history."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgerank.operators.congestion import (
    compute_daily_load,
    extract_stays,
    with_congestion,
)
from lodgerank.operators.correlation import correlations
from lodgerank.schema import (
    BOOKING,
    DESTINATION_ID,
    HOTEL_ID,
    IMPRESSION_KEY,
    IS_TEST,
    STARS,
)
from lodgerank.session import create_small_df
from lodgerank.sources import tables
from lodgerank.sources.outputs import Outputs

# Maps each measure to (hotel column, column with the mean over the visitor's past stays).
_VISITOR_HISTORY_COLUMNS = {
    "stars": (STARS, "visitor_hist_starrating"),
    "price": ("price_usd", "visitor_hist_adr_usd"),
}


def stay_congestion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute hotel and destination congestion during each impression's stay, based on other searches' bookings.

    Writes the booked nights per day of the year to ``hotel_schedule`` and ``destination_schedule``.
    """
    outputs = Outputs.of(spark, "stay_congestion", out_dir)
    result_df = stays_df = extract_stays(tables.read_stacked_logs(spark, data_dir))
    for level, key in {"hotel": HOTEL_ID, "destination": DESTINATION_ID}.items():
        daily_load_df = outputs[f"{level}_schedule"].write(
            compute_daily_load(stays_df, key)
        )
        result_df = with_congestion(
            result_df, stays_df, daily_load_df, key, f"{level}_congestion"
        )
    return result_df.select(
        IS_TEST, *IMPRESSION_KEY, "hotel_congestion", "destination_congestion"
    )


def visitor_history_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hotel star ratings and prices with the visitor's historical means, for shown and for booked hotels.

    An impression is included in a measure only if both the hotel value and the historical mean are known.
    """
    stack_args = ", ".join(
        f"'{measure}', double({hotel_col}), {history_col}"
        for measure, (hotel_col, history_col) in _VISITOR_HISTORY_COLUMNS.items()
    )
    measures_df = (
        tables.read_labelled_log(spark, data_dir)
        .selectExpr(
            *IMPRESSION_KEY,
            BOOKING,
            f"stack({len(_VISITOR_HISTORY_COLUMNS)}, {stack_args}) AS (measure, offered, usual)",
        )
        .filter("nanvl(offered, 0) > 0 AND nanvl(usual, 0) > 0")
        .dropDuplicates([*IMPRESSION_KEY, "measure"])
        .withColumn(
            "population",
            F.expr(
                f"explode(if({BOOKING} = 1, array('shown', 'booked'), array('shown')))"
            ),
        )
    )
    keys = ["population", "measure"]
    correlations_df = correlations(
        measures_df, keys, "offered", "usual"
    ).withColumnRenamed("row_count", "impressions")
    all_groups_df = create_small_df(
        spark,
        product(("shown", "booked"), _VISITOR_HISTORY_COLUMNS),
        "population string, measure string",
    )
    return all_groups_df.join(F.broadcast(correlations_df), keys, "left").fillna(
        0, ["impressions"]
    )
