"""Tables updated incrementally from a stream of impressions or delivered lines.

Each function processes all available input and returns its stored table. Called again with a runner on the
same folder, it processes only new data. There are no watermarks because rows arriving weeks late must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgerank.functions.dates import search_date
from lodgerank.functions.dcg import NDCG_AT_5
from lodgerank.functions.labels import relevance
from lodgerank.models.ensemble import Ensemble
from lodgerank.operators.groups import top_n_per_group
from lodgerank.operators.metrics import RELEVANCE_GRADES, grade_counts, ideal_dcg
from lodgerank.operators.ranking import (
    DISPLAYED_ORDER,
    NUM_RECOMMENDATIONS,
    deduplicate_impressions,
    top_hotels,
)
from lodgerank.operators.rates import COUNTS, rates_by
from lodgerank.schema import (
    BOOKING,
    CLICK,
    HOTEL_ID,
    IMPRESSION_KEY,
    IS_TEST,
    LABELLED_LOG_SCHEMA,
    DISPLAY_MODE,
    PAIR_KEY,
    POSITION,
    SEARCH_ID,
)
from lodgerank.session import cached
from lodgerank.sources.deliveries import (
    parse_valid_rows,
    validate_lines,
    get_rejected_lines,
)
from lodgerank.streaming.runner import StreamRunner


def ingest_deliveries(lines: DataFrame, runner: StreamRunner) -> DataFrame:
    """Upsert the latest version of each impression, count its ``versions``, and quarantine invalid lines."""
    keys = (*IMPRESSION_KEY, IS_TEST)
    impressions_table = runner.table("impressions", *keys)
    quarantine_table = runner.change_log("quarantine", "line_id")
    value_columns = [
        name for name in (*LABELLED_LOG_SCHEMA.names, "line_id") if name not in keys
    ]

    def merge_versions(batch_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        latest = F.expr(
            f"max_by(struct({', '.join(value_columns)}), line_id) AS latest"
        )
        versions = F.sum("versions").alias("versions")
        return (
            _union_with_stored(batch_df, stored_df)
            .groupBy(*keys)
            .agg(latest, versions)
            .select(*keys, "latest.*", "versions")
        )

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        with cached(validated_df):
            quarantine_table.upsert(get_rejected_lines(validated_df), batch_id)
            parsed_df = parse_valid_rows(validated_df).withColumn("versions", F.lit(1))
            impressions_table.merge(
                parsed_df.select(*keys, *value_columns, "versions"),
                batch_id,
                merge_versions,
            )

    runner.run(validate_lines(lines), write_batch)
    return impressions_table.read().selectExpr(
        IS_TEST, *LABELLED_LOG_SCHEMA.names, "line_id", "versions"
    )


def daily_position_rates(impressions: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain click and booking rates per search date, display mode and position."""
    rates_table = runner.change_log(
        "daily_position_rates", "search_date", DISPLAY_MODE, POSITION
    )
    runner.run(
        rates_by(
            impressions, search_date().alias("search_date"), DISPLAY_MODE, POSITION
        ),
        rates_table.upsert,
    )
    return rates_table.read()


def pair_position_history(impressions: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain position count, mean and standard deviation per hotel-destination pair under the site's ranking."""
    history_table = runner.change_log("pair_history", *PAIR_KEY)
    position_stats_df = (
        deduplicate_impressions(impressions.filter(F.col(DISPLAY_MODE) == 0))
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("appearances"),
            F.log(F.count("*")).alias("log_count"),
            F.avg(POSITION).alias("avg_position"),
            F.stddev_samp(POSITION).alias("std_position"),
        )
    )
    runner.run(position_stats_df, history_table.upsert)
    return history_table.read()


def search_quality(impressions: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain each search's outcome counts and the NDCG@5 of its displayed order.

    Only a few counts and the first five hotels are stored per search, regardless of its size. That is enough to
    update the metrics when more of its rows arrive.
    """
    searches_table = runner.table("searches", SEARCH_ID)
    grade_columns = {grade: f"reaching_{grade}" for grade in RELEVANCE_GRADES}

    def summarise_batch(batch_df: DataFrame) -> DataFrame:
        totals = dict(zip(COUNTS, (F.count("*"), F.sum(CLICK), F.sum(BOOKING))))
        totals |= {
            grade_columns[grade]: count for grade, count in grade_counts().items()
        }
        shown = F.collect_list(
            F.struct(*DISPLAYED_ORDER, relevance().alias("relevance"))
        ).alias("shown")
        top_k_df = (
            top_n_per_group(
                batch_df, [SEARCH_ID], DISPLAYED_ORDER, NDCG_AT_5.k, "rank_no"
            )
            .groupBy(SEARCH_ID)
            .agg(shown)
        )
        return (
            batch_df.groupBy(SEARCH_ID)
            .agg(*(total.alias(name) for name, total in totals.items()))
            .join(top_k_df, SEARCH_ID)
        )

    def merge_summaries(batch_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        combined_df = _union_with_stored(batch_df, stored_df)
        shown = F.expr(
            f"slice(sort_array(flatten(collect_list(shown))), 1, {NDCG_AT_5.k}) AS shown"
        )
        merged_df = combined_df.groupBy(SEARCH_ID).agg(
            shown,
            *(F.sum(name).alias(name) for name in (*COUNTS, *grade_columns.values())),
        )
        idcg = ideal_dcg({grade: F.col(name) for grade, name in grade_columns.items()})
        return merged_df.withColumn(
            "ndcg", NDCG_AT_5.ratio(NDCG_AT_5.list_dcg(F.col("shown.relevance")), idcg)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            searches_table.merge(summarise_batch(batch_df), batch_id, merge_summaries)

    runner.run(deduplicate_impressions(impressions), write_batch)
    return searches_table.read().select(SEARCH_ID, *COUNTS, "ndcg")


def recommendations(
    impressions: DataFrame, runner: StreamRunner, ranker: Ensemble
) -> DataFrame:
    """Maintain each search's top five hotels by ranker score.

    The top five of the stored and new hotels are the top five overall, and duplicate rows have no
    effect, so this needs no state besides the table.
    """
    ranker.check_features(impressions)
    recommendations_table = runner.table("recommendations", SEARCH_ID)

    def merge_top_hotels(batch_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
        combined_df = _union_with_stored(batch_df, stored_df)
        sorted_hotels_sql = "sort_array(array_distinct(flatten(collect_list(hotels))))"
        return combined_df.groupBy(SEARCH_ID).agg(
            F.expr(f"slice({sorted_hotels_sql}, 1, {NUM_RECOMMENDATIONS}) AS hotels")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hotels = F.expr(
            f"collect_list(struct(-score AS sort_key, {HOTEL_ID}, score)) AS hotels"
        )
        top_hotels_df = top_hotels(
            deduplicate_impressions(
                ranker.score(batch_df).select(*IMPRESSION_KEY, "score")
            )
        )
        recommendations_table.merge(
            top_hotels_df.groupBy(SEARCH_ID).agg(hotels), batch_id, merge_top_hotels
        )

    runner.run(impressions, write_batch)
    exploded_df = recommendations_table.read().select(SEARCH_ID, F.posexplode("hotels"))
    return exploded_df.selectExpr(
        SEARCH_ID, "pos + 1 AS rank_no", f"col.{HOTEL_ID}", "col.score"
    )


def _union_with_stored(batch_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    return (
        batch_df
        if stored_df is None
        else batch_df.unionByName(stored_df.select(*batch_df.columns))
    )
