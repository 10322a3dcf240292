"""Parse uploaded CSV files stored one per row in a ``content`` column, each with its own header.

Spark's CSV reader maps every file to one schema by position. This module instead splits records and
fields with regular expressions, in the JVM and without a shuffle, and maps columns by name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import (
    TYPE_WIDENING_ORDER,
    generality,
    parse_decimal,
    parse_whole,
)
from tillwatch.functions.times import parse_utc
from tillwatch.operators.columns import evaluate_once
from tillwatch.runtime import collection_literal
from tillwatch.schema import (
    CATEGORIES,
    EXTRAS,
    FLAGS,
    LABEL,
    LABELLED_FIELDS,
    PAYMENT_FIELDS,
    TIME,
)

NEEDED_FOR_SCORING = (
    "transaction_time",
    "user_id",
    "amount",
    "country",
    "bin_country",
    "channel",
    "avs_match",
    "cvv_result",
    "shipping_distance_km",
)

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def check_headers(uploads: DataFrame) -> DataFrame:
    """Report each upload's missing and extra columns, and whether it can be used for scoring or training."""
    header = F.col("header")
    can_score = (
        F.size(F.array_except(_string_array_literal(NEEDED_FOR_SCORING), header)) == 0
    )
    return with_header(uploads).select(
        "upload_id",
        F.size(header).alias("column_count"),
        F.sort_array(
            F.array_except(_string_array_literal(PAYMENT_FIELDS), header)
        ).alias("missing_columns"),
        F.sort_array(
            F.array_except(header, _string_array_literal(LABELLED_FIELDS))
        ).alias("extra_columns"),
        can_score.alias("can_score"),
        (can_score & F.array_contains(header, LABEL)).alias("can_train"),
    )


def filter_scorable(uploads: DataFrame, *extra_required_cols: str) -> DataFrame:
    """Return the uploads whose header has all columns required for scoring, plus ``extra_required_cols``."""
    missing_cols = F.array_except(
        _string_array_literal([*NEEDED_FOR_SCORING, *extra_required_cols]), "header"
    )
    return (
        with_header(uploads).filter(F.size(missing_cols) == 0).select(uploads.columns)
    )


def with_header(uploads: DataFrame) -> DataFrame:
    """Add the first record as raw text (``header_line``) and as an array of column names (``header``)."""
    line = F.col("header_line")
    col_names = F.when(line != "", _fields(line)).otherwise(_string_array_literal(()))
    first_record = F.regexp_extract("content", _RECORD, 1)
    return uploads.withColumn("header_line", first_record).withColumn(
        "header", evaluate_once(col_names)
    )


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Explode uploads into one row per data record, with its raw ``line`` and parsed ``fields``.

    ``places`` holds the 1-based header position of each schema column, or 0 if it is missing.
    ``other_places`` maps each extra column to its position.
    """
    header = F.col("header")
    records = F.regexp_extract_all("content", F.lit(_RECORD), 1)
    extras = F.array_except(header, _string_array_literal(LABELLED_FIELDS))
    layout_cols = {
        "places": F.array(
            *(F.array_position(header, name) for name in LABELLED_FIELDS)
        ),
        "other_places": F.map_from_arrays(
            extras, F.transform(extras, lambda name: F.array_position(header, name))
        ),
        "column_count": F.size(header),
    }
    return (
        with_header(uploads)
        .withColumns(layout_cols)
        .select(
            "upload_id", *layout_cols, F.posexplode(records).alias("row_no", "line")
        )
        .filter(F.col("row_no") > 0)
        .withColumn("row_no", F.col("row_no").cast("bigint"))
        .withColumn("fields", evaluate_once(_fields(F.col("line"))))
    )


def overlong_records(records: DataFrame) -> DataFrame:
    """Return the records that have more fields than their header and so cannot be mapped to columns."""
    return records.filter(~_fits_header()).select("upload_id", "row_no", "line")


def cast_records_to_schema(records: DataFrame) -> DataFrame:
    """Cast records to the schema, dropping any with too many fields. ``line`` is padded to the header's width.

    Columns outside the schema are kept as strings in the ``_extras`` map.
    """
    extras = F.transform_values(
        "other_places",
        lambda _, position: F.nullif(
            F.get("fields", position.cast("int") - 1), F.lit("")
        ),
    )
    padding = F.repeat(F.lit(","), F.col("column_count") - F.size("fields"))
    raw_cols = [
        F.get("fields", F.col("places")[index].cast("int") - 1).alias(name)
        for index, name in enumerate(LABELLED_FIELDS)
    ]
    return (
        records.filter(_fits_header())
        .select(
            "upload_id",
            "row_no",
            *raw_cols,
            extras.alias(EXTRAS),
            F.concat("line", padding).alias("line"),
        )
        .withColumns({name: _cast_field(name) for name in LABELLED_FIELDS})
    )


def read_uploads(uploads: DataFrame) -> DataFrame:
    """Parse all uploads into one typed payment table, keyed by ``upload_id`` and ``row_no``."""
    return cast_records_to_schema(parse_upload_records(uploads)).drop(EXTRAS, "line")


def infer_column_roles(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest data type and the feature role (categorical or numeric) of each column per upload."""
    field = F.col("field")
    columns_df = with_header(uploads).select(
        "upload_id", F.posexplode("header").alias("position", "name")
    )
    stats_df = (
        parse_upload_records(uploads)
        .filter(_fits_header())
        .select("upload_id", F.posexplode("fields").alias("position", "field"))
        .filter(field != "")
        .groupBy("upload_id", "position")
        .agg(F.count("*").alias("filled"), F.max(generality(field)).alias("generality"))
    )
    inferred_type = F.get(
        _string_array_literal(TYPE_WIDENING_ORDER), F.coalesce("generality", F.lit(0))
    )
    is_categorical = (inferred_type == "string") | F.col("name").isin(
        *CATEGORIES, *FLAGS
    )
    return columns_df.join(stats_df, ["upload_id", "position"], "left").select(
        "upload_id",
        "position",
        F.col("name").alias("column_name"),
        F.coalesce("filled", F.lit(0)).alias("filled"),
        inferred_type.alias("inferred_type"),
        F.when(is_categorical, "categorical").otherwise("numeric").alias("role"),
    )


def _string_array_literal(names) -> Column:
    return collection_literal(list(names), "array<string>")


def _fits_header() -> Column:
    return F.size("fields") <= F.col("column_count")


def _fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields. Most records contain no quotes and only need a plain split."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _cast_field(name: str) -> Column:
    raw_value = F.col(name)
    data_type = LABELLED_FIELDS[name]
    if name == TIME:
        return parse_utc(raw_value)
    if data_type == "string":
        return F.when(raw_value != "", raw_value)
    return (
        parse_decimal(raw_value)
        if data_type == "double"
        else parse_whole(raw_value, data_type)
    )
