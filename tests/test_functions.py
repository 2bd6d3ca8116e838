"""Test column functions against hand-written cases. Phone numbers and addresses are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.samples import BOLD_A, NBSP, PIZZA, WIDE_SPACE, make_df
from tiffinlake.editions import MASTER_LIST_EDITION, STANDARD_EDITION
from tiffinlake.functions import identifiers, labels, numbers, text, times


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper asserting that an expression on `x` maps each key of `cases` to its value."""

    def assert_cases(expression, cases, input_type="string"):
        input_df = make_df(
            spark, enumerate(cases), f"place int, x {input_type}"
        ).repartition(1)
        results = input_df.select("place", expression).collect()
        assert dict(zip(cases, (value for _, value in sorted(results)))) == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_null_tokens_match_exactly(check):
    cases = dict.fromkeys([*text.NULL_TOKENS, None]) | {
        v: v for v in (" nan", "NONE", " ", "0")
    }
    check(text.cell("x"), cases)
    check(text.cell(F.col("x")), cases)


def test_strip_and_normalize_handle_unicode_whitespace(check):
    padded = f"\t{NBSP}a {WIDE_SPACE}\nb\r\n"
    zero_width = "\N{ZERO WIDTH SPACE}a"
    check(
        text.strip("x"), {padded: f"a {WIDE_SPACE}\nb", " ": "", zero_width: zero_width}
    )
    check(
        text.normalize_whitespace("x"), {padded: "a b", text.WHITESPACE: "", None: None}
    )


def test_parse_number(check):
    valid = {
        "5": 5.0,
        f" -1.5{NBSP}": -1.5,
        ".5": 0.5,
        "7.": 7.0,
        "+1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "1,249.00",
        "Rs 240",
        "180d",
        "5f",
        "inf",
        "NaN",
        "0x10",
        "1e999",
        ".",
        "",
        "५",
        None,
    ]
    check(numbers.parse_number("x"), valid | dict.fromkeys(invalid))


def test_to_integer_string(check):
    cases = {
        560100.0: "560100",
        560100.9: "560100",
        0.0: "0",
        -0.4: "0",
        1e18: None,
        None: None,
    }
    check(numbers.to_integer_string("x"), cases, "double")


def test_scaled_values_round_half_to_even(check):
    check(numbers.round_scaled("x", 1), {6.25: 6.2, 6.35: 6.4, None: None}, "double")
    check(numbers.round_scaled("x", 2), {2.675: 2.68, 1.015: 1.01}, "double")
    near_ties = {1.0249999999999997: 1.02, 1.0250000000000004: 1.02}
    check(numbers.round_to_cents("x"), near_ties, "double")


def test_percent_variants_differ_only_for_zero_denominator(check):
    numerator = F.lit(1)
    check(numbers.percent(numerator, "x", 2), {3: 33.33, 0: None}, "int")
    check(numbers.percent_or_zero(numerator, "x", 1), {3: 33.3, 0: 0.0}, "int")
    check(
        numbers.percent_with_min_denominator(numerator, "x", 2),
        {3: 33.33, 0: 100.0},
        "int",
    )


def test_parse_time(check):
    valid = {
        "2026-02-13 23:08:09": datetime(2026, 2, 13, 23, 8, 9),
        "2026-02-13T3:08:09.25": datetime(2026, 2, 13, 3, 8, 9, 250_000),
        "2026-03-08 02:30": datetime(2026, 3, 8, 2, 30),
        f"\t2026-02-13{NBSP}": datetime(2026, 2, 13),
        "2/3/2026 9:05": datetime(2026, 2, 3, 9, 5),
        "12/12/2026 12:12:12 PM": datetime(2026, 12, 12, 12, 12, 12),
        "13/02/2026T12:00:00.000001 AM": datetime(2026, 2, 13, 0, 0, 0, 1),
        "07 Jan 2026 8:00 PM": datetime(2026, 1, 7, 20),
        "12 May 2026 12:30": datetime(2026, 5, 12, 12, 30),
        "29 Feb 2024": datetime(2024, 2, 29),
        "1678-01-01": datetime(1678, 1, 1),
        "31 Dec 2261": datetime(2261, 12, 31),
    }
    invalid = [
        "2026",
        "10:30",
        "2026-2-3",
        "2026-02-29",
        "31/4/2026",
        "13/13/2026",
        "0/1/2026",
        None,
    ]
    invalid += [
        "2026-02-13 24:00",
        "2026-02-13 10:60",
        "2026-02-13 23:59:60",
        "2026-02-13 0:30 AM",
    ]
    invalid += [
        "2026-02-13 13:00 PM",
        "2026-02-13 10:00:00.1234567",
        "2026-02-13T10:00:00Z",
        "",
    ]
    invalid += [
        "1677-12-31",
        "2262-01-01",
        "7 Foo 2026",
        "2026-02-13 10:00:00,5",
        "2026-02-13T",
    ]
    check(times.parse_time("x"), valid | dict.fromkeys(invalid))


def test_parse_log_time_accepts_decimal_comma(check):
    cases = {
        "2026-02-26 01:33:19,979185": datetime(2026, 2, 26, 1, 33, 19, 979_185),
        "1,2": None,
    }
    check(times.parse_log_time("x"), cases)


def test_parse_utc_time(check):
    valid = {
        "2026-02-13T23:08:09+05:30": datetime(2026, 2, 13, 17, 38, 9),
        "2026-02-13 23:08:09.5-00:30": datetime(2026, 2, 13, 23, 38, 9, 500_000),
        "2026-02-13T23:08Z": datetime(2026, 2, 13, 23, 8),
        "2026-02-13 23:08:09": datetime(2026, 2, 13, 23, 8, 9),
        " 13/2/2026 11:08 PM-18:00 ": datetime(2026, 2, 14, 17, 8),
        "2026-02-13": datetime(2026, 2, 13),
    }
    invalid = [
        "2026-02-13Z",
        "2026-02-13+05:30",
        "2026-02-13 10:00 +05:30",
        "2026-02-13 10:00+18:01",
    ]
    invalid += [
        "2026-02-13 10:00+0530",
        "2026-02-13 10:00+05:60",
        "2026-02-30 10:00+05:30",
        None,
    ]
    check(times.parse_utc_time("x"), valid | dict.fromkeys(invalid))


def test_combined_date_and_time_requires_valid_time(check):
    timestamp = times.parse_time(
        times.concat_date_and_time(F.lit(date(2026, 1, 1)), "x")
    )
    cases = {
        " 10:30 AM": datetime(2026, 1, 1, 10, 30),
        "23:59:59": datetime(2026, 1, 1, 23, 59, 59),
    }
    check(timestamp, cases | dict.fromkeys([" ", "", "asap", None]))


def test_calendar_parts_use_the_iso_week_and_english_names(check):
    parts = F.struct(*times.calendar_parts("x", "order").values())
    cases = {
        datetime(2024, 12, 30, 23): (
            date(2024, 12, 30),
            2024,
            12,
            "December",
            1,
            23,
            "Monday",
        ),
        datetime(2026, 3, 8, 2, 30): (
            date(2026, 3, 8),
            2026,
            3,
            "March",
            10,
            2,
            "Sunday",
        ),
        None: (None,) * 7,
    }
    check(parts, cases, "timestamp_ntz")


def test_time_arithmetic_ignores_daylight_saving(check):
    start = F.expr("TIMESTAMP_NTZ '2026-03-08 00:00:00'")
    cases = {
        datetime(2026, 3, 9): 24.0,
        datetime(2026, 3, 8, 0, 0, 0, 36): 36e-6 / 3600,
    }
    check(times.hours_between(start, "x"), cases, "timestamp_ntz")

    day = timedelta(days=1)
    cases = {datetime(2026, 3, 8, 23, 59, 59, 999_999): 0, datetime(2026, 3, 9): 1}
    check(
        times.time_bucket("x", day) - times.time_bucket(start, day),
        cases,
        "timestamp_ntz",
    )


def test_parse_phone(check):
    variants = [
        "5550100200",
        "5550100200.0",
        "915550100200.0",
        "+91 55501-00200",
        "05550100200",
    ]
    variants += [f"{NBSP}915550100200\n", "55501.000200"]
    invalid = ["12345", "9155501002", "9155501002.0", "XXXXXX4021", "5.550100E9", None]
    invalid += ["५५५०१००२००"]
    cases = dict.fromkeys(variants, "5550100200") | dict.fromkeys(invalid)
    check(identifiers.parse_phone("x"), cases | {"919155501002": "9155501002"})


def test_extract_onboarded_shop_id(check):
    cases = {
        "{'shop_id': 'S1', 'shop_id': 'S2'}": "S1",
        f"{{'shop_id':{NBSP}' S3'}}": " S3",
        "{'shop_id': ''}": None,
        "{}": None,
    }
    check(identifiers.extract_onboarded_shop_id("x"), cases)


def test_extract_postcode(check):
    valid = [
        "560100",
        "204, Park Rd,\n560100, India",
        "5601001 x560102 560100-560103",
        "a 560100",
    ]
    no_boundary = [
        "5601001",
        "_560100",
        "é560100",
        "560100५",
        f"{BOLD_A}560100",
        f"560100{BOLD_A}",
    ]
    cases = dict.fromkeys([*valid, f"{PIZZA}560100"], "560100") | dict.fromkeys(
        no_boundary
    )
    check(identifiers.extract_postcode("x"), cases)


def test_campaign_names(check):
    reports = {
        "in/lunch_deal_xlsx_-_report.csv": "lunch_deal",
        "lunch_deal_-_report.csv": "lunch_deal",
        "_lunch___deal__report.CSV": "lunch_deal",
        "lunch_deal.csv": "lunch_deal",
        "lunch_report_-_report.csv": "lunch",
        "lunch_-_report_report.csv": "lunch_-_report",
    }
    check(identifiers.report_campaign_name("x"), reports)
    check(identifiers.workbook_campaign_name("x"), {"cmp__cmp_a__b_.xlsx": "cmp_a_b"})


def test_infer_platform(check):
    shared = {"GFFW1": "gf_whatsapp", "SWWA1": "sw_whatsapp", "SWYO1": "sw_app"}
    shared |= dict.fromkeys(["gffw1", " SWWA1", None], "unknown")
    check(
        labels.infer_platform("x", STANDARD_EDITION.platform_prefixes),
        shared | {"GF1": "unknown"},
    )
    master_list_prefixes = MASTER_LIST_EDITION.platform_prefixes
    check(
        labels.infer_platform("x", master_list_prefixes),
        shared | {"GF1": "gf_whatsapp"},
    )


def test_order_statuses(check):
    shared = {
        " COMPLETED\t": "Completed",
        "Accepted": "Accepted",
        " RtO ": "RtO",
        None: "Unknown",
    }
    lenient = {"In progress": "In-Progress", "canceled": "Cancelled"}
    check(labels.order_status("x", STANDARD_EDITION.status_spellings), shared | lenient)
    strict_spellings = MASTER_LIST_EDITION.status_spellings
    check(
        labels.order_status("x", strict_spellings),
        shared | {raw: raw for raw in lenient},
    )


def test_customer_segments(check):
    cases = {
        0: "One-time",
        1: "One-time",
        2: "Repeat",
        4: "Repeat",
        5: "Loyal",
        10: "VIP",
    }
    check(labels.customer_segment("x"), cases, "int")


def test_delivery_status_follows_receipt_precedence(check):
    receipts = (F.when(F.contains("x", F.lit(letter)), 1) for letter in "sdr")
    cases = {"r": "Read", "sdr": "Read", "d": "Delivered", "s": "Sent", "": "Failed"}
    check(labels.delivery_status(*receipts), cases)
