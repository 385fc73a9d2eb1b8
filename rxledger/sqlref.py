"""Snippets for writing expected-result SQL (DuckDB dialect) that tests compare jobs with."""

from rxledger.sources.tables import CLEAN_LINES_SQL

WITH_LINES = f"WITH lines AS ({CLEAN_LINES_SQL}) "

WS = "[\\s\\x{00A0}]"


def strip_ws(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def party_id(c: str) -> str:
    return f"coalesce(upper({strip_ws(c)}), '')"


def name_key(c: str) -> str:
    return f"regexp_replace(regexp_replace(lower({c}), '{WS}+', ' ', 'g'), '^ | $', '', 'g')"


def money(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(28,2))"


def count0(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


def gstin_ok(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '[0-9]{{2}}[A-Z]{{5}}[0-9]{{4}}[A-Z][A-Z0-9]Z[A-Z0-9]'), false)"


TOTAL_GST = "CAST(" + " + ".join(money(c) for c in ("cgst_amt", "sgst_amt", "igst_amt")) + " AS DECIMAL(28,2))"
