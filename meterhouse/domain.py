"""Domain constants: billing tiers, regions and HTTP statuses."""

from decimal import Decimal
from typing import NamedTuple


class BillingTier(NamedTuple):
    tier_name: str
    monthly_price_usd: Decimal
    rate_limit_rpm: int
    has_priority_access: bool


# Available subscription plans, in ascending price order.
BILLING_TIERS = (
    BillingTier("Free", Decimal("0.00"), 60, False),
    BillingTier("Starter", Decimal("25.00"), 300, False),
    BillingTier("Pro", Decimal("100.00"), 1000, True),
    BillingTier("Enterprise", Decimal("500.00"), 5000, True),
)
TIER_NAMES = tuple(tier.tier_name for tier in BILLING_TIERS)
RATE_LIMITS = {tier.tier_name: tier.rate_limit_rpm for tier in BILLING_TIERS}

# Supported regions and the HTTP status codes the gateway is expected to return.
REGIONS = (
    "us-east",
    "us-west",
    "eu-west",
    "eu-central",
    "ap-southeast",
    "ap-northeast",
)
HTTP_STATUSES = (200, 401, 429, 500)

# An event is on time if the gateway delivers it within a day of the request.
MAX_DELIVERY_DELAY_SECONDS = 24 * 60 * 60
