"""Build user dashboard tables by replaying the full message log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from cardwatch.operators import summaries
from cardwatch.operators.profiles import explode_user_cards
from cardwatch.operators.skew import salted_join
from cardwatch.operators.summaries import DASHBOARD_POINTS
from cardwatch.operators.timelines import Timelines
from cardwatch.sources.decoding import decode_valid_payments
from cardwatch.sources.folders import checkpointed
from cardwatch.sources.tables import replace_table


def write_user_dashboards(
    messages: DataFrame,
    users: DataFrame,
    output_dir: str,
    max_points: int = DASHBOARD_POINTS,
) -> DataFrame:
    """Aggregate the latest payments across the cards listed for each given user.

    Writes `series` and `card_activity` per card, `heat_points` and `summary` per user, and
    `unreadable_lists` for users skipped because their card list is null. Returns the summary.
    """
    replace_table(
        users.filter(isnull("cards")).select("user_id"),
        f"{output_dir}/unreadable_lists",
    )
    users = users.dropna(subset="cards")
    user_cards = explode_user_cards(users)

    marker_cols = summaries.label_marker_columns()
    payments = salted_join(
        checkpointed(decode_valid_payments(messages)), user_cards, "card_id", "semi"
    )
    timelines = Timelines.of(payments, "card_id")
    points = summaries.get_latest_rows(timelines, max_points).withColumns(marker_cols)
    points = points.select("card_id", "seq", *summaries.POINT_FIELDS, *marker_cols)
    series = replace_table(points, f"{output_dir}/series")
    activity = replace_table(
        summaries.summarize_activity(series), f"{output_dir}/card_activity"
    )
    heat_points = series.join(user_cards, "card_id").select(
        "user_id", "latitude", "longitude"
    )
    replace_table(heat_points, f"{output_dir}/heat_points")
    return replace_table(
        summaries.summarize_users(users, user_cards, activity), f"{output_dir}/summary"
    )
