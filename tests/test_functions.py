"""Unit tests for column expressions."""

import json
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, collect_list

from tercet.functions import meter_codec as codec
from tercet.functions.entity_tags import INDICATION_TAG, PRODUCT_TAG, clean_tag
from tercet.functions.markup import html_to_text
from tercet.functions.moments import alert_flag, merge_all_moments, aggregate_moments
from tercet.functions.terms import bag_of_words, tokenize_text
from tercet.operators.ordered import OrderedGroups
from tests.plain_pages import extract_text
from tests.support import create_df, collect_tuples


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("place", function(col("value"))))
        )
    ]


def test_html_to_text_strips_markup(spark):
    cases = {
        None: "",
        "un<i>do</i>": "undo",
        "<a title=\"1 > 0\" href='>'>link</a>": "link",
        "<p class=it's>quote in a bare value</p>": "quote in a bare value",
        "a<SCRIPT>if (x<y) '</p>'</ScRiPt >b<style/>c</style>d": "abd",
        "<scripted>kept</scripted>": "kept",
        "a<!-- <script> -->b<!-- never closed <p>c": "ab",
        "1 < 2 <3 & 4 > 3 <": "1 < 2 <3 & 4 > 3 <",
        "&lt;b&gt; &amp;amp; &#233;&#xE9; &zzq; &notit; &amp": "<b> &amp; éé &zzq; &notit; &amp",
        "&#0;&#x110000;&#xD800;&#150;&#128512;&#99999999999999999999;": "���–😀�",
        " \t a\r\n&#32;b&nbsp; ": "a b\xa0",
        'cut <a href="x>y': "cut",
    }
    assert apply_column_function(spark, html_to_text, cases) == list(cases.values())


def test_html_to_text_matches_reference_parser_on_malformed_html(spark):
    # Synthetic, deliberately malformed pages.
    fragments = """< > <p <a </ <! <? <!-- --> - = " ' / <script <Style </script </style> & ; &amp;
              &eacute &#x27; &NotEqualTilde; é word""".split() + [
        " ",
        "\n",
    ]
    rng = random.Random(1)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    assert apply_column_function(spark, html_to_text, pages) == [
        extract_text(page) for page in pages
    ]


def test_html_to_text_handles_large_pages(spark):
    repeats = 100_000
    pages = [
        "<!--" + "-a" * repeats + "-->end",
        "<a " + "x='>' " * repeats + ">end",
        "<script>" + "<b" * repeats + "</script>end",
        "<p>&eacute;</p>" * repeats + "end",
    ]
    assert apply_column_function(spark, html_to_text, pages) == [
        "end",
        "end",
        "end",
        "é" * repeats + "end",
    ]


def test_bag_of_words_counts_all_tokens(spark):
    texts = ["", "Été e-mail E_MAIL e", "b a b b a 10"]
    bags = apply_column_function(
        spark, lambda text: bag_of_words(tokenize_text(text)), texts
    )
    expected = [[], ["t", "e", "mail", "e_mail", "e"], "b a b b a 10".split()]
    assert [dict(bag) for bag in bags] == [Counter(tokens) for tokens in expected]


def test_parse_payload_reports_error_status(spark):
    # Synthetic, deliberately corrupted messages.
    valid = '{"DT_HR_HH":"2024-02-29_23_007_1","VAL":"-1.5"}'
    cases = {
        valid: "ok",
        json.dumps({"extra": [{}], **json.loads(valid)}, indent=2): "ok",
        valid.replace("-1", "\\u0031"): "ok",
        valid + "x": "bad_json",
        valid + "," + valid: "bad_json",
        f"[{valid}]": "bad_json",
        valid[:-1]: "bad_json",
        valid.replace('"', "'"): "bad_json",
        valid.replace("}", ",}"): "bad_json",
        valid.replace("2024", "2023"): "bad_key",
        valid.replace("DT", "dt"): "bad_key",
        '{"DT_HR_HH":{"a":1,"a":2},"VAL":"1"}': "bad_key",
        '{"DT_HR_HH":["2024-02-29_23_7_1"],"VAL":"1"}': "bad_key",
        '{"DT_HR_HH":20240229,"VAL":"1"}': "bad_key",
        valid.replace('"-1.5"', '{"a":1,"a":2}'): "bad_value",
        valid.replace('"-1.5"', "-1.5"): "bad_value",
        valid.replace("1.5", "1.5\\n"): "bad_value",
    }
    assert apply_column_function(
        spark, lambda text: codec.parse_payload(text).status, cases
    ) == [*cases.values()]


def test_plain_decimal_round_trips_without_scientific_notation(spark):
    numbers = [0.0, -2.5, 1e7, 123456789.125, 1.7976931348623157e308, 3e-9, -5e-324]
    texts = apply_column_function(spark, codec.plain_decimal, numbers, "double")
    assert [float(text) for text in texts] == numbers
    assert all(set(text) <= set("-.0123456789") for text in texts)


def test_zero_padding_does_not_truncate_ids(spark):
    assert apply_column_function(
        spark, codec.two_digits, [0, 7, 12, 123], "bigint"
    ) == ["00", "07", "12", "123"]


def test_clean_tag_applies_rules_in_order_and_is_idempotent(spark):
    cases = {
        ("ibuprofen", "I-ReporterState"): PRODUCT_TAG,
        ("Ibuprofen", "O"): "O",
        ("Ohio", "I-ReporterState"): "O",
        ("of", INDICATION_TAG): "O",
        ("of", PRODUCT_TAG): PRODUCT_TAG,
        ("pain", INDICATION_TAG): INDICATION_TAG,
    }

    def clean_twice(pair):
        return clean_tag(pair[0], clean_tag(pair[0], pair[1]))

    for clean in (lambda pair: clean_tag(pair[0], pair[1]), clean_twice):
        assert apply_column_function(spark, clean, cases, "array<string>") == list(
            cases.values()
        )


def test_merged_moments_are_numerically_stable_with_large_mean(spark):
    values = [1e9 + step / 8 for step in range(100)]
    df = create_df(
        spark, [(i % 7, x) for i, x in enumerate(values)], "part int, x double"
    )
    partials_df = df.groupBy("part").agg(aggregate_moments(col("x")).alias("moments"))
    merged = partials_df.agg(merge_all_moments(collect_list("moments"))).first()[0]
    expected = 100, statistics.mean(values), statistics.pvariance(values)
    assert tuple(merged) == pytest.approx(expected, rel=1e-7)


@pytest.mark.parametrize(
    "loads, two_sided, above",
    [
        ([0.1, 1e15 + 0.3], [0, 0], [0, 0]),
        ([1.1e13 + 0.1] * 9, [0] * 9, [0] * 9),
        ([5.0, 5.0, 9.0], [0, 0, 1], [0, 0, 1]),
        ([5.0, 5.0, 1.0], [0, 0, 1], [0, 0, 0]),
        ([0.1, 0.7, 0.1, 0.7], [0] * 4, [0] * 4),
    ],
)
def test_alert_flag_detects_deviations_and_ignores_rounding_error(
    spark, loads, two_sided, above
):
    df = create_df(
        spark,
        [(1, *day_load) for day_load in enumerate(loads)],
        "key int, day int, x double",
    )
    running_df = OrderedGroups(("key",), ("day",)).with_running_moments(
        df, "so_far", col("x")
    )
    flags = [
        alert_flag(col("x"), col("so_far"), two_sided=is_two_sided)
        for is_two_sided in (True, False)
    ]
    assert collect_tuples(running_df.orderBy("day").select(*flags)) == list(
        zip(two_sided, above)
    )
