import hashlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from martwright import functions
from martwright.session import create_small_df


def evaluate_expression(spark, expression, inputs):
    df = create_small_df(spark, [[text] for text in inputs], "text string")
    return dict(df.select("text", expression).collect())


def test_timestamp_parsing_accepts_only_supported_formats(spark):
    expected = {
        "2025-03-09": datetime(2025, 3, 9),
        " 2025-03-09T02:30:00 ": datetime(2025, 3, 9, 2, 30),
        "2024-02-29 23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1),
        "1582-10-10": datetime(1582, 10, 10),
    }
    # Deliberately malformed synthetic inputs.
    malformed = [
        "",
        "2025",
        "2025-1-1",
        "2025-11-31",
        "0000-01-01",
        "2025-01-01 24:00:00",
    ]
    malformed += ["2025-01-01 10:00", "2025-01-01 10:00:60", "2025-01-01 10:00:00Z"]
    malformed += [
        "2025-01-01\n",
        "\t2025-01-01",
        "2025-01-01 10:00:00.1234567",
        "٢٠٢٥-01-01",
        None,
    ]
    expected |= dict.fromkeys(malformed)
    assert (
        evaluate_expression(spark, functions.parse_text("text", "timestamp"), expected)
        == expected
    )


def test_date_parsing_truncates_time_component(spark):
    expected = {"2025-03-09 23:30:00": date(2025, 3, 9), "2025-03-09 25:00:00": None}
    assert (
        evaluate_expression(spark, functions.parse_text("text", "date"), expected)
        == expected
    )


def test_decimal_parsing_rounds_half_up_and_rejects_overflow(spark):
    valid = {" 1.005 ": "1.01", "-1.005": "-1.01", "+007": "7", "0.004": "0"}
    valid |= {"9999999999.994": "9999999999.99", "0" * 50 + "1." + "4" * 50: "1.44"}
    # Deliberately malformed synthetic inputs.
    invalid = [
        "9999999999.995",
        "9" * 50,
        "$12.50",
        "12,50",
        "NaN",
        "1e3",
        "1.",
        ".5",
        "",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert (
        evaluate_expression(spark, functions.parse_text("text", "decimal"), expected)
        == expected
    )


def test_flags_accept_only_true_and_false(spark):
    expected = {
        " TRUE ": True,
        "False": False,
        "Y": None,
        "0": None,
        "true\n": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, functions.parse_flag("text"), expected) == expected
    )


def test_lower_case_is_locale_independent(spark):
    inputs = ["IÉ@EXAMPLE.COM", "İ", "ΟΔΟΣ", " A "]
    assert evaluate_expression(spark, functions.lower_case("text"), inputs) == {
        t: t.lower() for t in inputs
    }


def test_surrogate_keys_distinguish_null_from_empty_and_respect_column_order(spark):
    df = create_small_df(
        spark, [("a", None), ("a", ""), ("é", "b")], "x string, y string"
    )
    keys = [key for (key,) in df.select(functions.surrogate_key("y", "x")).collect()]
    hash_inputs = ["_surrogate_key_null_-a", "-a", "b-é"]
    assert keys == [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]


def test_version_id_trims_trailing_zeros_from_fractional_seconds(spark):
    df = create_small_df(
        spark,
        [("k", datetime(2025, 1, 2, 3, 4, 5, 120000))],
        "id string, since timestamp_ntz",
    )
    (actual,) = df.select(functions.version_id("id", "since")).first()
    assert actual == hashlib.md5(b"k|2025-01-02 03:04:05.12").hexdigest()


def test_zero_pad_does_not_truncate(spark):
    padded_df = spark.range(9, 1_000_010, 1_000_000).select(
        functions.zero_pad(col("id"), 5)
    )
    assert [text for (text,) in padded_df.collect()] == ["00009", "1000009"]


def test_durations_ignore_dst_transitions(spark):
    timestamps = {
        "a": datetime(2025, 3, 9, 1, 30),
        "b": datetime(2025, 3, 9, 2, 30, 0, 1),
    }
    df = spark.range(1).withColumns(
        {name: functions.instant(t) for name, t in timestamps.items()}
    )
    assert df.select(functions.micros_between("a", "b")).first()[0] == 3_600_000_001


def test_instant_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without zone"):
        functions.instant(datetime(2025, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash", "'; --", "${spark.app.name}", "a\nb"]
)
def test_text_literal_preserves_special_characters(spark, text):
    assert spark.range(1).selectExpr(functions.text_literal(text)).first()[0] == text
