"""Column expressions for request cost, token usage and HTTP status."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def token_cost(
    input_price_col: str = "cost_per_input_token",
    output_price_col: str = "cost_per_output_token",
) -> Column:
    """Return the exact, unrounded cost of input and output tokens."""
    return col("tokens_input") * col(input_price_col) + col("tokens_output") * col(
        output_price_col
    )


def billed_cost() -> Column:
    """Return ``token_cost`` in USD, rounded once to six decimal places."""
    return F.round(token_cost(), 6).cast("decimal(18,6)")


def total_tokens() -> Column:
    """Sum input and output tokens as a bigint to avoid overflow."""
    return col("tokens_input").cast("bigint") + col("tokens_output")


def is_failure() -> Column:
    """Return whether the request failed for any reason (non-200 status)."""
    return col("http_status") != 200


def is_server_error() -> Column:
    """Return whether the request failed with a server error (HTTP 5xx)."""
    return col("http_status").between(500, 599)


def is_throttled() -> Column:
    """Return whether the gateway rate-limited the request (HTTP 429)."""
    return col("http_status") == 429


def is_unauthorised() -> Column:
    """Return whether the request failed gateway authentication (HTTP 401)."""
    return col("http_status") == 401
