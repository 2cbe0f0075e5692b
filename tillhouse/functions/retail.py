"""Retail business rules: statuses, tiers, membership, pricing and payment policy."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.conditions import bin_label, is_true
from tillhouse.functions.numeric import round2

# Order statuses, payment statuses and customer segments.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"
PAID, REFUNDED = "Paid", "Refunded"
PRIME, NON_PRIME = "Prime", "Non-Prime"

# Right-closed bins and their labels, for amounts in INR, ages in years and review scores.
PRICE_TIER_EDGES = (0, 500, 2000, 10000, math.inf)
PRICE_TIERS = ("Budget", "Mid-Range", "Premium", "Luxury")
AGE_GROUP_EDGES = (0, 25, 35, 45, 65)
AGE_GROUPS = ("18-25", "26-35", "36-45", "46-65")
SENTIMENT_EDGES = (0, 2, 3, 5)
SENTIMENTS = ("Negative", "Neutral", "Positive")

# Valid review score range, and inclusive thresholds for low and high scores.
MIN_SCORE, MAX_SCORE = 1, 5
LOW_SCORE, HIGH_SCORE = 2, 4

# Shop policy: tax per unit, discount bands, the membership term, and payment methods by order amount.
TAX_RATE = 0.18
MEMBER_DISCOUNT_BAND = (0.08, 0.15)
STANDARD_DISCOUNT_BAND = (0.02, 0.07)
MEMBERSHIP_MONTHS = 12
SMALL_ORDER_LIMIT = 5000
SMALL_ORDER_METHODS = ("UPI", "Cash on Delivery")
LARGE_ORDER_METHODS = ("Credit Card", "Debit Card", "Net Banking", "EMI")


def has_status(status: str) -> Column:
    """Return whether `order_status` equals `status`."""
    return F.col("order_status") == status


def has_valid_score() -> Column:
    """Return whether `review_score` is within the valid range."""
    return F.col("review_score").between(MIN_SCORE, MAX_SCORE)


def margin_pct(retail_price: Column, cost: Column) -> Column:
    """Return the margin as a percentage of the retail price, rounded to two decimals; null if the price is zero."""
    return round2(F.try_divide(retail_price - cost, retail_price) * 100)


def price_tier(amount: Column) -> Column:
    """Return the price tier, from Budget to Luxury; null for amounts of zero or less."""
    return bin_label(amount, PRICE_TIER_EDGES, PRICE_TIERS)


def age_group(age: Column) -> Column:
    """Return the age group. Minors fall in the youngest group, and ages over 65 return null."""
    return bin_label(age, AGE_GROUP_EDGES, AGE_GROUPS)


def sentiment(score: Column) -> Column:
    """Map a review score to a sentiment label; null if the score is out of range."""
    return bin_label(score, SENTIMENT_EDGES, SENTIMENTS)


def is_member_on(as_of_date: Column) -> Column:
    """Return whether the membership flag is set and `as_of_date` is within the term (inclusive). Never null."""
    in_term = as_of_date.between(F.col("prime_start_date"), F.col("prime_end_date"))
    return is_true(F.col("is_prime_customer") & in_term)


def segment(is_member: Column) -> Column:
    """Return the customer segment: Prime or Non-Prime."""
    return F.when(is_member, PRIME).otherwise(NON_PRIME)


def membership_end(start: Column) -> Column:
    """Return the membership end date, one year after `start`. A term starting on 29 February ends on 28 February."""
    return F.add_months(start, MEMBERSHIP_MONTHS)


def calculate_order_amounts(
    unit_price: Column, quantity: Column, discount_pct: Column
) -> dict[str, Column]:
    """Return the four billed amounts, keyed by column name. Each step is rounded; the final amount excludes tax."""
    total = round2(unit_price * quantity)
    discount = round2(total * discount_pct)
    return {
        "unit_price_tax": round2(unit_price * TAX_RATE),
        "total_amount": total,
        "total_discount": discount,
        "final_amount": round2(total - discount),
    }


def discount_band(is_member: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum discount allowed by policy."""
    low, high = (
        F.when(is_member, member_rate).otherwise(standard_rate)
        for member_rate, standard_rate in zip(
            MEMBER_DISCOUNT_BAND, STANDARD_DISCOUNT_BAND
        )
    )
    return low, high


def allowed_payment_methods(amount: Column) -> Column:
    """Return an array of the payment methods accepted for an order amount; null if the amount is null."""
    is_small = amount <= SMALL_ORDER_LIMIT
    small_methods = F.lit(list(SMALL_ORDER_METHODS))
    large_methods = F.lit(list(LARGE_ORDER_METHODS))
    return F.when(is_small, small_methods).when(~is_small, large_methods)


def expected_payment_status(order_status: Column) -> Column:
    """Return Refunded for cancelled orders and Paid for all others, including returned orders."""
    return F.when(order_status == CANCELLED, REFUNDED).otherwise(PAID)
