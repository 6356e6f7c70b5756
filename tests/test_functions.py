"""Test column expressions and line parsing against hand-computed values."""

from datetime import date

from pyspark.sql.functions import col, lit

from halfstar.functions.calendar import is_more_than_one_day_after, utc_date
from halfstar.functions.scale import floor_to_power, whole_stars
from halfstar.functions.text import genre_list, release_year
from halfstar.sources import archive
from halfstar.sources.literals import create_literal_df
from tests.made_up import SECONDS_PER_DAY, NEW_YEAR_2000, utc_from_epoch


def evaluate_expression(spark, expression, data_type, values):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, df.select(expression(col("value"))).toArrow()[0].to_pylist())
    )


def test_release_year_parses_four_digits_before_last_character(spark):
    expected = {
        "Harbour (1995)": 1995,
        "2001: A Trip (1968)": 1968,
        "X [1994]": 1994,
        "1994😀": 1994,
        "Two\nLines (0007)": 7,
        "Harbour (1995) ": None,
        "1994": None,
        "X (199?)": None,
        "X ( 994)": None,
        "X (-994)": None,
        "X (１９９４)": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, release_year, "string", expected) == expected


def test_genres_are_trimmed_lowercased_and_deduplicated(spark):
    expected = {" Drama|drama||CRIME ": ["drama", "crime"], "": [], None: None}
    assert evaluate_expression(spark, genre_list, "string", expected) == expected


def test_dates_are_utc_and_out_of_range_timestamps_return_null(spark):
    expected = {
        NEW_YEAR_2000 - 1: date(1999, 12, 31),
        NEW_YEAR_2000: date(2000, 1, 1),
        -1: date(1969, 12, 31),
        2**63 - 1: None,
    }
    assert evaluate_expression(spark, utc_date, "bigint", expected) == expected


def test_message_is_late_one_microsecond_past_one_day(spark):
    def is_late(arrival):
        return is_more_than_one_day_after(arrival, lit(0))

    expected = {
        utc_from_epoch(SECONDS_PER_DAY - 1, 1): False,
        utc_from_epoch(SECONDS_PER_DAY): False,
        utc_from_epoch(SECONDS_PER_DAY, 1): True,
    }
    assert evaluate_expression(spark, is_late, "timestamp", expected) == expected


def test_whole_stars_rounds_half_to_even(spark):
    expected = {0.5: 0, 1.5: 2, 2.5: 2, 3.5: 4, 4.5: 4, 4.6: 5}
    assert evaluate_expression(spark, whole_stars, "double", expected) == expected


def test_floor_to_power_is_exact_at_boundaries(spark):
    base_10 = {1: 1, 9: 1, 10: 10, 999: 100, 1000: 1000, 10**15 - 1: 10**14}
    base_2 = {1: 1, 3: 2, 8: 8, 2**49 - 1: 2**48}
    assert (
        evaluate_expression(
            spark, lambda count: floor_to_power(count, 10), "bigint", base_10
        )
        == base_10
    )
    assert (
        evaluate_expression(
            spark, lambda count: floor_to_power(count, 2), "bigint", base_2
        )
        == base_2
    )


def test_rating_lines_get_first_matching_status(spark):
    # The corrupt lines are synthetic test data.
    expected = {
        " 007 :: 8 :: 04.50 :: 10 \r": ("ok", 7, 8, 4.5, 10),
        "1::2::0::4": ("ok", 1, 2, 0.0, 4),
        "x::2::9": ("field_count", None, None, None, None),
        "x::2::9::4": ("bad_value", None, None, None, None),
        "1:::2::3::4": ("bad_value", None, None, None, None),
        "1::2::5.01::4": ("off_scale", None, None, None, None),
    }
    lines = create_literal_df(spark, [(line,) for line in expected], "raw_line string")
    assert {
        row[0]: row[1:] for row in archive.parse_rating_lines(lines).collect()
    } == expected


def test_movie_lines_are_split_on_first_two_delimiters(spark):
    expected = {
        '1::"Big" Day, The (1990)::Drama\r': (1, '"Big" Day, The (1990)', "Drama"),
        "7:::A::B::C": (7, ":A", "B::C"),
        " 3 ::Short": (3, "Short", ""),
        "m4::Title::Drama": (None, "Title", "Drama"),
        "": (None, "", ""),
    }
    lines = create_literal_df(spark, [(line,) for line in expected], "raw_line string")
    assert {
        row[0]: row[1:] for row in archive.parse_movie_lines(lines).collect()
    } == expected
