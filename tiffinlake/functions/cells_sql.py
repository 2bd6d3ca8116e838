"""DuckDB SQL reference implementation of the cell parsing rules.

Modules ending in `_sql` reimplement their sibling jobs in simple SQL, without optimizing for
scale. The tests compare each job's output with its reference query.
"""

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"
_NULL_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_DATE_FORMATS = ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d %b %Y")
_TIME_OF_DAY_FORMATS = (
    "%H:%M:%S",
    "%H:%M:%S.%f",
    "%H:%M",
    "%I:%M %p",
    "%I:%M:%S %p",
    "%I:%M:%S.%f %p",
)
_TIMESTAMP_FORMATS = [
    *(
        date_fmt + sep + time_fmt
        for date_fmt in _DATE_FORMATS
        for sep in " T"
        for time_fmt in _TIME_OF_DAY_FORMATS
    ),
    *_DATE_FORMATS,
]
_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d? [A-Z][a-z]{2} \d{4})"
    r"([ T]\d\d?:\d\d(:\d\d(\.\d{1,6})?)?( [AP]M)?)?"
)
_ZONED_TIMESTAMP_PATTERN = r"^(.*:\d\d[.\d]*(?: [AP]M)?)(?:Z|([+-])(\d\d):([0-5]\d))$"


def cell(text: str) -> str:
    """Replace null tokens with null."""
    return f"(CASE WHEN {text} NOT IN ({_NULL_TOKENS}) THEN {text} END)"


def select_cleaned_cells(table: str) -> str:
    """Build a subquery that applies `cell` to every non-metadata column of an export table."""
    data_columns = "COLUMNS(* EXCLUDE (row_seq, source_file, arrived_at))"
    return (
        f"(SELECT row_seq, source_file, arrived_at, {cell(data_columns)} FROM {table})"
    )


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    """Trim the string and collapse each run of whitespace to a single space."""
    return f"regexp_replace({strip(text)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def number(text: str) -> str:
    """Parse a finite double, returning null for invalid input."""
    value = f"TRY_CAST({strip(text)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({strip(text)}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def to_integer_string(value: str) -> str:
    """Truncate a number to an integer string, returning null if it exceeds 18 digits."""
    return f"if(abs({value}) < 1e18, TRY_CAST(trunc({value}) AS BIGINT)::VARCHAR, NULL)"


def phone(text: str) -> str:
    """Normalize a phone number to ten digits, returning null for invalid input."""
    national_number = rf"regexp_replace(replace({strip(text)}, '.0', ''), '^\+?91', '')"
    return rf"nullif(regexp_extract(regexp_replace({national_number}, '\D', '', 'g'), '\d{{10}}$'), '')"


def extract_onboarded_shop_id(text: str) -> str:
    """Extract the shop ID from the onboarding details, returning null if absent."""
    return f"nullif(regexp_extract({text}, '''shop_id'':{_WHITESPACE_PATTERN}*''([^'']+)''', 1), '')"


def time(text: str) -> str:
    """Parse a timestamp in any supported format, returning null for invalid input."""
    return f"""(CASE WHEN regexp_full_match({strip(text)}, '{_TIMESTAMP_PATTERN}')
        AND regexp_extract({text}, '[0-9]{{4}}') BETWEEN '1678' AND '2261'
        THEN try_strptime({strip(text)}, {_TIMESTAMP_FORMATS}) END)"""


def log_time(text: str) -> str:
    """Parse a timestamp like `time`, also accepting a comma before fractional seconds."""
    return time(f"replace({text}, ',', '.')")


def utc_time(text: str) -> str:
    """Parse a timestamp like `time` and convert it to UTC using its optional offset."""
    local_text, sign, hours, minutes = (
        f"regexp_extract({strip(text)}, '{_ZONED_TIMESTAMP_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    offset_minutes = (
        f"coalesce(TRY_CAST({hours} AS INT) * 60 + TRY_CAST({minutes} AS INT), 0)"
    )
    local_timestamp = time(f"coalesce(nullif({local_text}, ''), {text})")
    utc_adjustment = f"to_minutes(if({sign} = '-', 1, -1) * {offset_minutes})"
    return (
        f"if({offset_minutes} <= 18 * 60, {local_timestamp} + {utc_adjustment}, NULL)"
    )


def percent(numerator: str, denominator: str, decimals: int) -> str:
    """Compute a rounded percentage, returning null if the denominator is zero."""
    scale = 10**decimals
    return f"(round_even(({numerator})::DOUBLE / nullif({denominator}, 0) * 100 * {scale}, 0) / {scale})"
