"""Join keys shared across feeds: phone numbers, shop IDs, postcodes and campaign names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffinlake.functions import ColumnOrName, isolate_codegen
from tiffinlake.functions.text import null_if_empty, strip

PHONE_DIGITS = 10
COUNTRY_CODE = "91"

# Matches the shop ID in the onboarding details, which are exported as a stringified dict.
_ONBOARDED_SHOP_PATTERN = r"(?U)'shop_id':\s*'([^']+)'"
# Six digits with no adjacent letter, digit or underscore. A letter may span two UTF-16 code units.
_POSTCODE_PATTERN = r"\d{6}(?<![\p{L}\p{N}_]{1,2}\d{6})(?![\p{L}\p{N}_])"
# Prefixes and suffixes that the messaging tool adds to campaign names, in removal order.
_REPORT_AFFIXES = (r"(?i)\.csv\z", r"_xlsx_-_report\z", r"_-_report\z", r"_report\z")
_WORKBOOK_AFFIXES = (r"(?i)\.xlsx\z", r"^cmp_")


def parse_phone(text: ColumnOrName) -> Column:
    """Normalize a phone number to its last ten digits.

    Removes every `.0`, one leading country code and all non-digits, and returns null if fewer than
    ten digits remain. A bare ten-digit number that starts with the country code is therefore
    rejected. Common formats use a substring fast path that costs a third of the general path.
    """
    fast_path_pattern = rf"^(?:{COUNTRY_CODE})?+\d{{{PHONE_DIGITS}}}(?:\.0)?\z"
    digits = F.regexp_replace(
        F.replace(strip(text), F.lit(".0")), rf"^\+?{COUNTRY_CODE}|\D", ""
    )
    valid_digits = F.when(
        F.rlike(text, F.lit(fast_path_pattern)), F.substring_index(text, ".", 1)
    ).when(F.length(digits) >= PHONE_DIGITS, digits)
    return isolate_codegen(F.substring(valid_digits, -PHONE_DIGITS, PHONE_DIGITS))


def extract_onboarded_shop_id(details: ColumnOrName) -> Column:
    """Extract the shop ID from the onboarding details, returning null if absent."""
    return null_if_empty(F.regexp_extract(details, _ONBOARDED_SHOP_PATTERN, 1))


def extract_postcode(address: ColumnOrName) -> Column:
    """Extract the first standalone six-digit number, returning null if absent."""
    return null_if_empty(F.regexp_extract(address, _POSTCODE_PATTERN, 0))


def report_campaign_name(path: ColumnOrName) -> Column:
    """Extract the campaign name from a CSV report's file name."""
    return _extract_name_from_path(path, _REPORT_AFFIXES)


def workbook_campaign_name(path: ColumnOrName) -> Column:
    """Extract the campaign name from a workbook's file name."""
    return _extract_name_from_path(path, _WORKBOOK_AFFIXES)


def _extract_name_from_path(path: ColumnOrName, affixes: tuple[str, ...]) -> Column:
    name = F.substring_index(path, "/", -1)
    for affix in affixes:
        name = F.regexp_replace(name, affix, "")
    return isolate_codegen(F.btrim(F.regexp_replace(name, "__+", "_"), F.lit("_")))
