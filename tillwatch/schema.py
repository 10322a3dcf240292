"""Column names, column groups and the schemas of the tables that the library reads."""

ID = "transaction_id"
USER = "user_id"
TIME = "transaction_time"
LABEL = "is_fraud"
# Optional column that distinguishes rows with duplicate IDs.
ROW = "_row"
# Optional string-to-string map for extra fields that do not need their own columns.
EXTRAS = "_extras"

MEASURES = (
    "account_age_days",
    "total_transactions_user",
    "avg_amount_user",
    "amount",
    "shipping_distance_km",
)
CHECKS = ("avs_match", "cvv_result", "three_ds_flag")
FLAGS = ("promo_used", *CHECKS)
CATEGORIES = ("country", "bin_country", "channel", "merchant_category")

# The fields of a payment record and their types, in file order.
PAYMENT_FIELDS = {
    "transaction_id": "bigint",
    "user_id": "bigint",
    "account_age_days": "bigint",
    "total_transactions_user": "bigint",
    "avg_amount_user": "double",
    "amount": "double",
    "country": "string",
    "bin_country": "string",
    "channel": "string",
    "merchant_category": "string",
    "promo_used": "int",
    "avs_match": "int",
    "cvv_result": "int",
    "three_ds_flag": "int",
    "shipping_distance_km": "double",
    "transaction_time": "string",
}
LABELLED_FIELDS = {**PAYMENT_FIELDS, LABEL: "int"}
NUMERIC_INPUTS = tuple(name for name in PAYMENT_FIELDS if name in MEASURES + FLAGS)


def as_ddl(fields: dict[str, str]) -> str:
    """Format a mapping from column name to data type as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


TABLE_SCHEMAS = {
    "payments": as_ddl(LABELLED_FIELDS),
    "incoming_payments": as_ddl({**PAYMENT_FIELDS, "received_at": "timestamp"}),
    "upload_files": "upload_id bigint, file_name string, uploaded_at timestamp, content string",
    "form_requests": "request_id bigint, received_at timestamp, body string",
    "score_log": "transaction_id bigint, model string, split string, is_fraud int, score double",
    "country_zones": "country string, zone_name string",
    "model_bundles": """
        model string, feature_columns array<string>, base_margin double, default_threshold double,
        target string,
        fe_config struct<new_account_days: int, rolling_windows: array<string>,
                         categorical_cols: array<string>, drop_cols: array<string>,
                         extra_cols: array<string>>,
        dataset_columns array<string>, reads_labels boolean""",
    "model_trees": """
        tree_id bigint, model string,
        nodes array<struct<feature: string, split_value: double, yes_child: int, no_child: int,
                           missing_child: int, gain: double, cover: double, leaf_value: double>>""",
}
