"""DuckDB equivalents of the strict string parsers, used in the reference SQL that tests compare queries against."""


def parse_timestamp_sql(text: str) -> str:
    pattern = r"'\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'"
    is_well_formed = f"regexp_full_match({text}, {pattern}) AND {text} >= '0001'"
    return f"if({is_well_formed}, try_strptime({text}, '%Y-%m-%d %H:%M:%S'), NULL)"


def parse_date_sql(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{8}}') AND {text} >= '0001', try_strptime({text}, '%Y%m%d')::DATE, NULL)"


def parse_unsigned_int_sql(text: str, max_digits: int) -> str:
    return rf"if(regexp_full_match({text}, '\d{{1,{max_digits}}}'), try_cast({text} AS BIGINT), NULL)"


def blank_to_null_sql(text: str) -> str:
    return f"if({text} IN ('NaT', 'nan', 'None', ''), NULL, {text})"
