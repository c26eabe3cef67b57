"""Test column expressions on fixed examples and against a Python reference on random text."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgersync.functions.billing import parse_price
from ledgersync.functions.markers import (
    extract_all_refs,
    extract_first_ref,
    extract_normalized_number,
)
from ledgersync.functions.text import fold_case, is_blank, match_key, extract_trigrams
from ledgersync.functions.times import seconds_between
from ledgersync.presets import CUSTOMER_LINK, LinkSpec
from tests.support import make_df


def assert_expression_results(expression, expected):
    df = make_df("text string", [(text,) for text in expected])
    assert dict(df.select("text", expression).collect()) == expected


def test_extract_first_ref_reads_seven_characters_after_marker():
    expected = {
        "Kundennummer: 000037\nmore": "000037",
        "Kundennummer:  000037": "00003",
        "Kundennummer:000037\nx": "000037\n",
        "Kundennummer:\xa0000037": "\xa0000037",
        "Kundennummer: 😀😀😀😀😀😀😀": "😀" * 6,
        "İİİ kundenNUMMER: ab0001 Kundennummer: 2": "ab0001",
        "x" * 50_000 + "Kundennummer:": "",
        "Kundennummer 000037": None,
        None: None,
    }
    assert_expression_results(extract_first_ref("text", CUSTOMER_LINK), expected)


def test_extract_first_ref_matches_literal_marker_with_custom_width():
    spec = LinkSpec("customer", "Kd.-Nr. (Ü):", "Customer", "customer", width=4)
    assert_expression_results(
        extract_first_ref("text", spec),
        {"kd.-nr. (ü): 12345": "123", "Kdx-Nr. Ü: 1": None},
    )


NOTES_STRATEGY = st.lists(
    st.sampled_from(["Kundennummer:", "KUNDEN", "nummer:", " ", "\n", "7", "é😀"])
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(NOTES_STRATEGY.map("".join), min_size=40))
def test_extract_all_refs_returns_one_ref_per_marker(texts):
    def expected_refs(text):
        marker_ends = [
            n
            for n in range(len(text) + 1)
            if text[:n].lower().endswith("kundennummer:")
        ]
        return [text[end : end + 7].strip(" ") for end in marker_ends]

    assert_expression_results(
        extract_all_refs("text", CUSTOMER_LINK),
        {text: expected_refs(text) for text in texts},
    )


def test_extract_normalized_number_skips_whitespace_and_restores_leading_zeros():
    expected = {
        "Kundennummer: \t\xa0\r\n37.": "000037",
        "Kundennummer:  Käe052x": "Käe052x",
        "Kundennummer: 1234567": "1234567",
        "Kundennummer: ? Kundennummer: 1": None,
    }
    assert_expression_results(
        extract_normalized_number("text", CUSTOMER_LINK), expected
    )


def test_match_key_ignores_only_case_accents_and_trailing_spaces():
    equivalent = dict.fromkeys(["KAE052  ", "Käé052", "Käe052"], "kae052")
    assert_expression_results(
        match_key("text"),
        {**equivalent, "İğ": "ig", " 1": " 1", "1\n": "1\n", None: None},
    )


def test_fold_case_maps_each_character_independently():
    expected = {"ÖL": "öl", "ẞß": "ßß", "İ": "i", "ΟΔΟΣ": "οδοσ", "οδος": "οδοσ"}
    assert_expression_results(fold_case("text"), expected)


def test_is_blank_matches_only_null_empty_or_spaces():
    assert_expression_results(
        is_blank("text"), {None: True, "": True, "  ": True, "\t": False, "\xa0": False}
    )


def test_extract_trigrams_drops_punctuation_and_duplicates():
    assert_expression_results(
        extract_trigrams("text"), {"Äb-Äb äb": ["äbä", "bäb"], "a.b": [], None: None}
    )


def test_parse_price_accepts_only_plain_decimals_with_comma_or_point():
    valid = {
        " 3,5 ": Decimal("3.50"),
        "-0.05": Decimal("-0.05"),
        "999999999": 999999999,
    }
    invalid = [
        "",
        "1.234,50",
        "3,",
        ",5",
        "3,500",
        "+3",
        "3\n",
        "1000000000",
        "9,99 €",
        None,
    ]
    assert_expression_results(parse_price("text"), valid | dict.fromkeys(invalid))


def test_seconds_between_ignores_daylight_saving_time(configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    start = datetime(2025, 3, 30, 1, 30)
    df = make_df(
        "a timestamp_ntz, b timestamp_ntz", [(start, start + timedelta(hours=2))]
    )
    assert df.select(seconds_between(col("a"), col("b"))).first()[0] == 7200
