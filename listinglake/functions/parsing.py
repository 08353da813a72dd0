"""Parse Vietnamese free text into typed values.

The rules are deliberately literal to keep results comparable with historical data: a dot used as
a thousands separator is parsed as a decimal point, and a price per square metre as a total price.
Unparseable input returns null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglake.functions.payload import has_field, payload_field

# Payload keys read during cleaning, in composed Unicode (NFC).
LINK_KEY = "Link"
PRICE_KEY = "Mức giá"
AREA_KEY = "Diện tích"
BEDROOMS_KEY = "Số phòng ngủ"
BATHROOMS_KEY = "Số toilet"
ADDRESS_KEY = "Địa chỉ"
DISTRICT_KEY = "Huyện"
LATITUDE_KEY = "Latitude"
LONGITUDE_KEY = "Longitude"
TITLE_KEY = "Tiêu đề"
POSTED_DATE_KEY = "posted_date"

# URL substrings mapped to property types (flat, house, land, villa), in order of precedence.
PROPERTY_TYPES = {
    "ban-can-ho": "Căn hộ",
    "ban-nha": "Nhà",
    "ban-dat": "Đất",
    "ban-biet-thu": "Biệt thự",
}
OTHER_PROPERTY_TYPE = "Khác"

# Price multipliers in VND (billion, million), in order of precedence, and the "negotiable" marker.
PRICE_UNITS = {"tỷ": 1e9, "triệu": 1e6}
NEGOTIABLE = "Thỏa thuận"

# Validate the format before casting, since a failed cast costs far more than a regex match.
_FIRST_NUMBER = r"\A[^\d.,]*+(\d++[.,]?+\d*+|[.,]\d++)(?![.,])"
_FIRST_COUNT = r"\A\D*+0*(\d{1,10})(?!\d)"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def property_type(link: Column) -> Column:
    """Infer the property type from a listing URL using case-sensitive substring matching."""
    return _lookup_by_substring(link, PROPERTY_TYPES).otherwise(OTHER_PROPERTY_TYPE)


def parse_price(text: Column) -> Column:
    """Parse a price such as '2,5 tỷ' or '850 triệu' into VND; null without a known unit."""
    return _finite_or_null(
        _lookup_by_substring(text, PRICE_UNITS) * _extract_first_number(text)
    )


def parse_area(text: Column) -> Column:
    """Parse an area such as '75,5 m²' as square metres, ignoring the unit."""
    return _finite_or_null(_extract_first_number(text))


def parse_room_count(text: Column) -> Column:
    """Parse the first integer in text such as '2 phòng' or '2-3'; null if it overflows an int."""
    return _regexp_extract_or_null(text, _FIRST_COUNT).try_cast("int")


def parse_coordinate(text: Column) -> Column:
    """Parse the entire string as a finite double, without a range check. '10,5' returns null."""
    return _finite_or_null(F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))


def parse_posted_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def clean_text(text: Column) -> Column:
    """Trim leading and trailing spaces, preserving tabs, line breaks and non-breaking spaces."""
    return F.trim(text)


def city_from_address(address: Column) -> Column:
    """Return the last comma-separated part, trimmed; null if it is empty before trimming."""
    last_part = F.substring_index(address, ",", -1)
    return F.when(last_part != "", clean_text(last_part))


def normalize_address(address: Column) -> Column:
    """Normalize an address to lowercase Unicode NFC, collapsing and trimming whitespace."""
    # Spark has no Unicode normalization function, so call its bundled ICU library.
    normalizer = (F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"))
    composed = F.when(
        address.isNotNull(), F.reflect(*normalizer, address, F.lit(False))
    )
    return F.trim(F.regexp_replace(F.lower(composed), r"\p{IsWhite_Space}+", " "))


def quality_flags(document: Column) -> dict[str, Column]:
    """Return presence flags for a raw listing's five key fields, whether or not they parse."""
    is_fixed_price = ~payload_field(document, PRICE_KEY).contains(NEGOTIABLE)
    return {
        "has_price": F.coalesce(is_fixed_price, F.lit(False)),
        "has_area": has_field(document, AREA_KEY),
        "has_address": has_field(document, ADDRESS_KEY),
        "has_bedrooms": has_field(document, BEDROOMS_KEY),
        "has_coordinates": has_field(document, LATITUDE_KEY)
        & has_field(document, LONGITUDE_KEY),
    }


def quality_score(document: Column) -> Column:
    """Return the fraction of true `quality_flags`, summing first so three give exactly 0.6."""
    flags = quality_flags(document).values()
    return sum(flag.cast("int") for flag in flags) / len(flags)


def _extract_first_number(text: Column) -> Column:
    """Parse the first sequence of digits, dots and commas; null if it has multiple separators."""
    return F.replace(
        _regexp_extract_or_null(text, _FIRST_NUMBER), F.lit(","), F.lit(".")
    ).try_cast("double")


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group; null on no match, where `regexp_extract` returns ''."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def _finite_or_null(number: Column) -> Column:
    """Replace values that overflow a double with null so they do not corrupt averages.

    Modulo infinity leaves finite values unchanged and turns infinite values into NaN.
    """
    return F.nanvl(number % float("inf"), F.lit(None))


def _lookup_by_substring(text: Column, mapping: dict) -> Column:
    (substring, value), *remaining = mapping.items()
    result = F.when(text.contains(substring), value)
    for substring, value in remaining:
        result = result.when(text.contains(substring), value)
    return result
