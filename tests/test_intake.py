"""Test ingestion of CSV files, uploads and form requests. The malformed files and bodies are synthetic."""

import csv
import io
import random
import re
from datetime import UTC, datetime

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.samples import payments
from tillwatch.plans import intake as plans
from tillwatch.runtime import small_table
from tillwatch.schema import (
    CATEGORIES,
    FLAGS,
    LABELLED_FIELDS,
    PAYMENT_FIELDS,
    TABLE_SCHEMAS,
)
from tillwatch.sources import forms, uploads
from tillwatch.sources.tables import read_table

EDGE_CASE_FILES = [
    None,
    "",
    "\ufeff",
    "\n\r\n",
    "amount",
    "\ufeff\r\n\r\namount,country\r\n\r\n1,FR\r\n",
    "amount;country\n1;FR\n1,5;FR\n",
    'country,amount,country\n"a,""b""\r\nc",1e2,ignored\n"",,\n""\n \n',
    "Amount, country,amount,\n1,2,3,4,5\n1,2,nan\n1,2,-INF,\n",
    'channel,country\n5" disk,FR\nweb,US',
    'user_id,note,promo_used\n1.0,"'
    + 'long, ""note""\n' * 20_000
    + '",3000000000\n 2 ,,1e0',
    ",\n,\n",
]


def random_csv(seed: int) -> str:
    """Generate a well-formed CSV whose fields mix numeric fragments, quotes, delimiters and line breaks."""
    rng, buffer = random.Random(seed), io.StringIO()
    tokens = [
        "1",
        "0",
        "25",
        ".",
        "e",
        "-",
        " ",
        '"',
        ",",
        "\n",
        "\r\n",
        "\\",
        "é",
        "nan",
        "\u2028",
    ]
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(
        rng.choices(["amount", "user_id", "country", "is_fraud", 'a,"b"\n', ""], k=4)
    )
    for _ in range(rng.randrange(6)):
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.randrange(6))
        )
    return buffer.getvalue()


@pytest.fixture(params=["odd files", "stored files"])
def files(request, spark, medium_tables):
    if request.param == "odd files":
        contents = EDGE_CASE_FILES + [random_csv(seed) for seed in range(1_000)]
        return small_table(
            spark, enumerate(contents), "upload_id bigint, content string"
        )
    return read_table(spark, medium_tables, "upload_files").select(
        "upload_id", "content"
    )


def test_records_match_reference_csv_parser(files):
    expected = [
        row
        for upload in files.collect()
        for row in brute_force.parse_upload_rows(*upload)
    ]
    assert_same_rows(uploads.read_uploads(files), expected)


def test_headers_are_checked_by_exact_name(files):
    expected = []
    for upload_id, content in files.collect():
        header = (brute_force.parse_csv_records(content) or [[]])[0]
        names = set(header)
        can_score = set(uploads.NEEDED_FOR_SCORING) <= set(header)
        missing = sorted(set(PAYMENT_FIELDS) - names)
        extra = sorted(names - set(LABELLED_FIELDS))
        expected.append(
            (
                upload_id,
                len(header),
                missing,
                extra,
                can_score,
                can_score and "is_fraud" in names,
            )
        )
    assert_same_rows(uploads.check_headers(files), expected)


def test_type_inference_considers_every_value(files):
    def infer_type(values: list[str]) -> str:
        if all(re.fullmatch(r" *[+-]?[0-9]+ *", value) for value in values):
            return "integer" if values else "empty"
        non_finite_pattern = re.compile(r" *[+-]?(nan|inf) *", re.IGNORECASE)
        is_numeric = all(
            brute_force.DECIMAL.fullmatch(value) or non_finite_pattern.fullmatch(value)
            for value in values
        )
        return "double" if is_numeric else "string"

    expected = []
    for upload_id, content in files.collect():
        header, *records = brute_force.parse_csv_records(content) or [[]]
        for index, name in enumerate(header):
            values = [
                r[index] for r in records if index < len(r) <= len(header) and r[index]
            ]
            role = (
                "categorical"
                if infer_type(values) == "string" or name in CATEGORIES + FLAGS
                else "numeric"
            )
            expected.append(
                (upload_id, index, name, len(values), infer_type(values), role)
            )
    assert_same_rows(uploads.infer_column_roles(files), expected)


def test_overlong_records_are_quarantined(spark, medium_tables, tmp_path):
    valid_count = plans.read_uploads(spark, medium_tables, str(tmp_path)).count()
    quarantined_count = read_table(spark, str(tmp_path), "overlong_records").count()
    contents = (
        read_table(spark, medium_tables, "upload_files").select("content").collect()
    )
    assert quarantined_count and valid_count + quarantined_count == sum(
        len(brute_force.parse_csv_records(text)[1:]) for (text,) in contents
    )


def parsed(spark, bodies):
    rows = [
        (request_id, datetime(2025, 10, 1, tzinfo=UTC), body)
        for request_id, body in enumerate(bodies)
    ]
    return forms.parse_requests(
        small_table(spark, rows, TABLE_SCHEMAS["form_requests"])
    )


def test_valid_bodies_are_filled_with_defaults(spark):
    bodies = {
        "{}": (100.0, "FR", 0),
        ' {"amount": null,\n "country": " fr", "avs_match": 1}\n': (100.0, " fr", 1),
        '{"amount": 1e2, "country": "", "Avs_match": 7}': (100.0, "", 0),
        '{"amount": "x", "amount": -0.10, "user_id": [{"a": 1, "a": 2}], "digest": 5}': (
            -0.1,
            "FR",
            0,
        ),
        '{"amount": 3, "amount": null, "country": "caf\\u00e9"}': (100.0, "café", 0),
    }
    completed_df = forms.complete_requests(parsed(spark, bodies)).orderBy("request_id")
    assert collect_rows(completed_df.select("amount", "country", "avs_match")) == list(
        bodies.values()
    )
    assert set(collect_rows(completed_df.select("user_id", "transaction_time"))) == {
        (0, datetime(2025, 10, 1))
    }


def test_invalid_bodies_are_quarantined(spark):
    not_an_object = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "amount=4",
        '{"amount": 4',
    ]
    trailing_content = ["{} x", "{}{}", "{},{}", "{}]", '{},{"digest":"0"}]}', "{}}"]
    nonstandard_json = [
        "{'amount': 4}",
        '{"amount": 4,}',
        '{"amount": NaN}',
        '{"amount": 04}',
    ]
    invalid_numbers = [
        '{"amount": "4"}',
        '{"amount": true}',
        '{"amount": 1e999}',
        '{"amount": {"a": 1, "a": 1}}',
    ]
    invalid_strings = ['{"country": 33}', '{"channel": ["web"]}']
    invalid_flags = [
        f'{{"promo_used": {value}}}'
        for value in ("2", "1.0", "true", '"1"', "4294967297")
    ]
    bodies = (
        not_an_object
        + trailing_content
        + nonstandard_json
        + invalid_numbers
        + invalid_strings
        + invalid_flags
    )
    assert_same_rows(
        forms.invalid_requests(parsed(spark, bodies)).drop("received_at"),
        enumerate(bodies),
    )
