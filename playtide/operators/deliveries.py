"""Classification of HTTP responses from the external receiver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.json_values import with_parsed_json

SUCCESS = "success"
ERROR_BODY = "error_body"
TIMEOUT = "timeout"
BAD_STATUS = "bad_status"

# By far the most common response body, matched directly to skip JSON parsing.
OK_RESPONSE_BODY = '{"status":"ok"}'


def with_verdict(calls: DataFrame) -> DataFrame:
    """Add a `verdict` column based on each call's `http_status` and `response_body`.

    The receiver reports some failures with HTTP 200, so success also requires the body to be a
    JSON object whose top-level status is exactly "ok".
    """
    status = F.col("http_status")
    body = F.col("response_body")
    parse_input = calls.withColumn(
        "_body", F.when((status == 200) & (body != OK_RESPONSE_BODY), body)
    )
    parsed = with_parsed_json(parse_input, "_answer", "_body", "struct<status string>")
    verdict = (
        F.when(status.isNull(), TIMEOUT)
        .when(status != 200, BAD_STATUS)
        .when((body == OK_RESPONSE_BODY) | (F.col("_answer.status") == "ok"), SUCCESS)
        .otherwise(ERROR_BODY)
    )
    return parsed.select(*calls.columns, verdict.alias("verdict"))


def successes(calls: DataFrame) -> DataFrame:
    """Return the event ID and attempt time of each successful delivery."""
    return (
        with_verdict(calls)
        .filter(F.col("verdict") == SUCCESS)
        .select("event_id", "attempted_at")
    )
