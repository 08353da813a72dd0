"""Metrics and labels derived from a typed listing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price categories, ordered from the lowest quartile to the highest.
PRICE_CATEGORIES = ("Budget", "Standard", "Premium", "Luxury")

# Area categories with their exclusive upper bounds in square metres, and the fallback category.
AREA_CATEGORIES = {"Small": 50, "Medium": 100, "Large": 200}
LARGEST_AREA_CATEGORY = "Very Large"

# Quality buckets with their inclusive lower score bounds, and the fallback bucket.
QUALITY_BUCKETS = {
    "Excellent (0.8-1.0)": 0.8,
    "Good (0.6-0.8)": 0.6,
    "Fair (0.4-0.6)": 0.4,
}
LOWEST_QUALITY_BUCKET = "Poor (0-0.4)"

# Alert severities with their exclusive lower z-score bounds, and the fallback severity.
SEVERITIES = {"HIGH": 4, "MEDIUM": 3}
LOWEST_SEVERITY = "LOW"

_MAX_INT = 2**31 - 1


def price_per_sqm(price: Column, area: Column) -> Column:
    """Return the price per square metre, or null if the area is not positive."""
    return F.when(area > 0, price / area)


def rooms_total(bedrooms: Column, bathrooms: Column) -> Column:
    """Sum bedrooms and bathrooms, treating null as 0 and capping the total to avoid overflow."""
    total = F.zeroifnull(bedrooms).cast("bigint") + F.zeroifnull(bathrooms)
    return F.least(total, F.lit(_MAX_INT)).cast("int")


def is_high_value(price: Column, p75: Column) -> Column:
    """Return whether the price is strictly above the third quartile."""
    return price > p75


def price_category(price: Column, p25: Column, p50: Column, p75: Column) -> Column:
    """Return the price's quartile label. Boundary values fall in the lower category."""
    cases = {
        name: price <= bound for name, bound in zip(PRICE_CATEGORIES, (p25, p50, p75))
    }
    return _first_matching_label(cases, PRICE_CATEGORIES[-1])


def area_category(area: Column) -> Column:
    """Return the area category. A null area matches no bound and falls back to 'Very Large'."""
    cases = {name: area < bound for name, bound in AREA_CATEGORIES.items()}
    return _first_matching_label(cases, LARGEST_AREA_CATEGORY)


def quality_bucket(score: Column) -> Column:
    """Return the reporting bucket for a quality score."""
    cases = {name: score >= bound for name, bound in QUALITY_BUCKETS.items()}
    return _first_matching_label(cases, LOWEST_QUALITY_BUCKET)


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return the absolute z-score, or null if the standard deviation is zero or null."""
    return F.try_divide(F.abs(value - mean), std)


def severity(z: Column) -> Column:
    """Return the alert severity for a z-score."""
    return _first_matching_label(
        {name: z > bound for name, bound in SEVERITIES.items()}, LOWEST_SEVERITY
    )


def alert_description(label: Column, z: Column) -> Column:
    """Format the alert message, rounding the z-score half up to one decimal place."""
    template = "%s deviates %.1f std deviations from city average"
    return F.format_string(template, label, F.round(z, 1))


def _first_matching_label(cases: dict[str, Column], default: str) -> Column:
    return F.coalesce(
        *(F.when(condition, name) for name, condition in cases.items()), F.lit(default)
    )
