"""Parse and validate scoring form requests. Each JSON body describes one payment."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import finite_or_null
from tillwatch.operators.columns import evaluate_once
from tillwatch.schema import PAYMENT_FIELDS, TIME

# Form fields and their default values.
FORM_DEFAULTS = {
    "amount": 100,
    "country": "FR",
    "bin_country": "FR",
    "channel": "web",
    "merchant_category": "electronics",
    "promo_used": 0,
    "avs_match": 0,
    "cvv_result": 0,
    "three_ds_flag": 0,
    "shipping_distance_km": 10,
}
# The form has no account data, so every request uses these typical values.
ACCOUNT_DEFAULTS = {
    "transaction_id": 0,
    "user_id": 0,
    "account_age_days": 100,
    "total_transactions_user": 10,
    "avg_amount_user": 50,
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``is_valid`` and a full payment record to each request. Supports streaming DataFrames.

    A body is valid if it is a single JSON object whose form fields have the expected types. Missing and
    null fields use the form defaults, and ``received_at`` is used as the transaction time.
    """
    fields = F.struct(*(_field_or_default(name).alias(name) for name in FORM_DEFAULTS))
    df = (
        _with_form(requests)
        .withColumn("fields", evaluate_once(fields))
        .select("*", "fields.*")
    )
    is_valid = reduce(
        and_, (F.col(name).isNotNull() for name in ("form", *FORM_DEFAULTS))
    )
    account_cols = {
        name: F.lit(value).cast(PAYMENT_FIELDS[name])
        for name, value in ACCOUNT_DEFAULTS.items()
    }
    df = df.withColumns(
        account_cols | {TIME: F.col("received_at"), "is_valid": is_valid}
    )
    return df.select(*requests.columns, "is_valid", *PAYMENT_FIELDS)


def complete_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the payment records of the valid requests."""
    return parsed_df.filter("is_valid").select("request_id", *PAYMENT_FIELDS)


def invalid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their raw bodies."""
    return parsed_df.filter(~F.col("is_valid")).select(
        "request_id", "received_at", "body"
    )


def _with_form(requests: DataFrame) -> DataFrame:
    """Add ``form``: a struct of variant fields, or null if the body is not a single JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the body is
    wrapped in an array and followed by a sentinel holding its MD5 digest, which must parse intact.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in FORM_DEFAULTS)
    schema = f"items array<struct<{fields_ddl}, digest: string>>, unreadable string"
    digest = F.md5("body")
    wrapped_json = F.concat(
        F.lit('{"items":['), "body", F.lit(',{"digest":"'), digest, F.lit('"}]}')
    )
    items = F.col("parsed.items")
    has_valid_sentinel = (F.size(items) == 2) & (F.get(items, 1)["digest"] == digest)
    form = F.when(
        has_valid_sentinel & F.col("parsed.unreadable").isNull(), F.get(items, 0)
    )
    parsed = evaluate_once(F.from_json(wrapped_json, schema, _STRICT_JSON))
    return requests.withColumn("parsed", parsed).withColumn("form", form)


def _field_or_default(name: str) -> Column:
    """Return a field's typed value, its default if missing or null, or null if it fails validation."""
    field = F.col("form")[name]
    data_type = PAYMENT_FIELDS[name]
    json_type = F.schema_of_variant(field)
    value = field.try_cast(data_type)
    is_valid_by_type = {
        "string": json_type == "STRING",
        "int": (json_type == "BIGINT") & value.isin(0, 1),
        "double": ~json_type.isin("STRING", "BOOLEAN")
        & finite_or_null(value).isNotNull(),
    }
    is_missing = field.isNull() | F.is_variant_null(field)
    return F.when(is_missing, FORM_DEFAULTS[name]).when(
        is_valid_by_type[data_type], value
    )
