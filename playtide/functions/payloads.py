"""Keys and event payloads for the serving store and the HTTP receiver."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide import settings
from playtide.functions.clock import minute_text, utc_text
from playtide.functions.json_values import to_json_with_nulls
from playtide.functions.reuse import built_once
from playtide.schemas import ENRICHED_COLUMNS


def leaderboard_member() -> Column:
    """Return the content ID as a string. Rankings break ties on it lexicographically, so "9" ranks above "10"."""
    return F.col("content_id").cast("string")


def latest_key() -> Column:
    return F.concat(F.lit(settings.LATEST_PREFIX), leaderboard_member())


def counter_key() -> Column:
    return F.concat(F.lit(settings.COUNTER_PREFIX), leaderboard_member())


def bucket_key(time: Column | str) -> Column:
    return F.concat(F.lit(settings.BUCKET_PREFIX), minute_text(time))


@built_once
def event_payload(struct: str | None = None) -> Column:
    """Serialize an enriched event to JSON from the given struct column, or from top-level columns by default."""
    fields = {
        name: F.col(f"{struct}.{name}" if struct else name) for name in ENRICHED_COLUMNS
    }
    fields["event_ts"] = utc_text(fields["event_ts"])
    return to_json_with_nulls(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    )
