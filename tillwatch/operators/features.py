"""Point-in-time feature tables that compare each payment with the user's prior payments only.

Serving features require no labels and contain no nulls, so training and scoring can share them. Research
features also use the user's earlier labels and leave nulls for the model to handle.

Categorical features are not expanded into one column per level. Each row lists its levels in ``indicators``,
which keeps the schema fixed, and ``align_features`` one-hot encodes them for a specific model.
"""

import re
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import signals
from tillwatch.functions.numbers import (
    finite_or_null,
    flag,
    parse_decimal,
    ratio_or_zero,
    zero_non_finite,
)
from tillwatch.functions.times import (
    COUNTRY_ZONES,
    MICROS_PER_SECOND,
    as_timestamp,
    to_local_ntz,
    local_time_parts,
    country_timezone,
)
from tillwatch.operators.columns import (
    check_columns,
    named,
    with_fields,
    drop_array_nulls,
)
from tillwatch.operators.history import DEFAULT_WINDOWS, count_column, user_history
from tillwatch.runtime import collection_literal
from tillwatch.schema import (
    CATEGORIES,
    EXTRAS,
    ID,
    LABEL,
    NUMERIC_INPUTS,
    PAYMENT_FIELDS,
    TIME,
)

INDICATORS = "indicators"
LABEL_HISTORY = (
    "user_tx_count",
    "transaction_count_cum",
    "user_fraud_count",
    "user_has_fraud_history",
    "user_fraud_rate",
)

History = Callable[[DataFrame, Sequence[str]], DataFrame]


def extra_feature(name: str) -> str:
    """Return the feature name for an extra column. Names that need sanitizing get a checksum to avoid collisions."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", name.lower())
    return (
        f"extra_{name}"
        if sanitized == name
        else f"extra_{sanitized}_{zlib.crc32(name.encode()):08x}"
    )


@dataclass(frozen=True)
class FeatureSettings:
    """Feature configuration stored with a model. Field names match those used in model bundles.

    Columns in ``drop_cols`` are excluded from the features, although the id is still kept as the row key.
    Each of ``extra_cols``, such as ``user_id`` or a vendor's score, becomes the numeric feature ``extra_<name>``.
    """

    new_account_days: int = 30
    rolling_windows: tuple[str, ...] = DEFAULT_WINDOWS
    categorical_cols: tuple[str, ...] = CATEGORIES
    drop_cols: tuple[str, ...] = (ID,)
    extra_cols: tuple[str, ...] = ()

    @property
    def categories(self) -> list[str]:
        """The categorical columns to one-hot encode."""
        return [name for name in self.categorical_cols if name not in self.drop_cols]

    @property
    def serving_columns(self) -> list[str]:
        """The numeric serving features, in column order."""
        return self._numeric(self._label_free("amount_diff_user_avg_past"))

    @property
    def research_columns(self) -> list[str]:
        """The numeric research features, in column order."""
        return self._numeric(
            [*self._label_free("amount_diff_user_avg"), *LABEL_HISTORY]
        )

    def _label_free(self, deviation_col: str) -> list[str]:
        return [
            *NUMERIC_INPUTS,
            "hour_local",
            "dayofweek_local",
            "day_local",
            "is_night",
            "avg_amount_user_past",
            deviation_col,
            "amount_delta_prev",
            "is_new_account",
            "security_mismatch_score",
            "country_bin_mismatch",
            "distance_amount_ratio",
            "channel_changed",
            "time_since_last",
            *map(count_column, self.rolling_windows),
            *map(extra_feature, self.extra_cols),
        ]

    def _numeric(self, names: Sequence[str]) -> list[str]:
        return [
            name
            for name in names
            if name not in (*self.drop_cols, *self.categorical_cols)
        ]


DEFAULT_SETTINGS = FeatureSettings()


def serving_features(
    payments: DataFrame,
    zones: Mapping[str, str] = COUNTRY_ZONES,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (ID,),
    history: History = user_history,
) -> DataFrame:
    """Return the ``keep`` columns and label-free features for each payment, filling null features with 0."""
    return _derive(payments, zones, settings, history).select(
        *keep,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in settings.serving_columns),
        INDICATORS,
    )


def research_features(
    payments: DataFrame,
    zones: Mapping[str, str] = COUNTRY_ZONES,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (ID,),
    history: History = user_history,
) -> DataFrame:
    """Return the ``keep`` columns, nullable features, label history and label for each payment.

    Label history assumes that a payment's label is known before the user's next payment. With a
    random split it also leaks test labels into training rows, so holdout metrics are optimistic.
    """
    columns = settings.research_columns
    return _derive(
        with_fields(payments, {LABEL: "int"}), zones, settings, history
    ).select(
        *keep,
        *(name for name in columns if name not in LABEL_HISTORY),
        INDICATORS,
        *(name for name in columns if name in LABEL_HISTORY),
        *([] if LABEL in keep else [LABEL]),
    )


def build_all_features(
    payments: DataFrame,
    zones: Mapping[str, str] = COUNTRY_ZONES,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (ID,),
) -> DataFrame:
    """Return the ``keep`` columns, the numeric feature arrays ``serving`` and ``research``,
    and the indicators, computed in a single pass over user history."""
    serving = F.array(
        *(F.coalesce(name, F.lit(0)) for name in settings.serving_columns)
    )
    return _derive(
        with_fields(payments, {LABEL: "int"}), zones, settings, user_history
    ).select(
        *keep,
        serving.cast("array<double>").alias("serving"),
        F.array(*settings.research_columns).cast("array<double>").alias("research"),
        INDICATORS,
    )


def local_calendar(
    payments: DataFrame, zones: Mapping[str, str] = COUNTRY_ZONES
) -> DataFrame:
    """Return each payment's UTC timestamp, its country's time zone, and its local date and time parts."""
    check_columns(payments, [TIME, "country"])
    return (
        payments.select(
            ID,
            as_timestamp(payments, TIME).alias("utc_time"),
            country_timezone(F.col("country"), zones).alias("zone_name"),
        )
        .withColumn("_clock", to_local_ntz(F.col("utc_time"), F.col("zone_name")))
        .withColumns(local_time_parts(F.col("_clock")))
        .drop("_clock")
    )


def indicator(column: str, value: Column | None = None) -> Column:
    """Return the one-hot feature name ``<column>_<value>``, or null if the value is null."""
    return F.concat(
        F.lit(f"{column}_"), (named(column) if value is None else value).cast("string")
    )


def active_indicators(columns: Sequence[str]) -> Column:
    """Return the names of a row's active one-hot features, in column order."""
    return drop_array_nulls(F.array(*map(indicator, columns)).cast("array<string>"))


def align_features(
    feature_columns: Sequence[str], numeric_cols: Sequence[str]
) -> Column:
    """Assemble a row's features into an array of doubles in model input order.

    Features that are neither in ``numeric_cols`` nor among the row's indicators are set to 0, and
    features that are not model inputs are dropped.
    """

    def as_array(names: list[str]) -> Column:
        if names[0] in numeric_cols:
            return F.array(*names).cast("array<double>")
        # Use a higher-order function, since one expression per name quickly exceeds JVM code size limits. Pass
        # the row's indicators as an argument, or Catalyst would inline them into the lambda body.
        levels = collection_literal(names, "array<string>")
        indicators = F.array_repeat(INDICATORS, len(names))
        return F.zip_with(
            indicators,
            levels,
            lambda active, level: F.array_contains(active, level).cast("double"),
        )

    groups = groupby(feature_columns, lambda name: name in numeric_cols)
    return F.concat(*(as_array(list(names)) for _, names in groups))


def align_batch(
    feature_columns: Sequence[str],
    numeric_cols: Sequence[str],
    matrix: np.ndarray,
    indicators: pa.Array,
) -> np.ndarray:
    """Align a batch like ``align_features`` inside a task, from a matrix of ``numeric_cols`` and the indicators."""
    indices = {name: index for index, name in enumerate(dict.fromkeys(feature_columns))}
    matches = pc.index_in(indicators.flatten(), pa.array(list(indices)))
    rows = pc.list_parent_indices(indicators).filter(matches.is_valid())
    inputs = np.zeros((len(indices), len(matrix)))
    inputs[matches.drop_null().to_numpy(), rows.to_numpy()] = 1
    for name, values in zip(numeric_cols, matrix.T):
        if name in indices:
            inputs[indices[name]] = values
    return inputs[[indices[name] for name in feature_columns]].T


def inputs_as_json(feature_columns: Sequence[str], inputs: Column) -> Column:
    """Serialize aligned inputs as a JSON object keyed by feature name, in model input order."""
    return F.to_json(
        F.map_from_arrays(
            collection_literal(list(feature_columns), "array<string>"), inputs
        )
    )


def _derive(
    payments: DataFrame,
    zones: Mapping[str, str],
    settings: FeatureSettings,
    history: History,
) -> DataFrame:
    """Compute all serving and research features, leaving missing values null. Catalyst prunes unused columns."""
    check_columns(payments, [TIME])
    category_aliases = {
        name: f"_{extra_feature(name)}"
        for name in settings.categories
        if name not in PAYMENT_FIELDS
    }
    indicators = [
        indicator(name, F.col(category_aliases.get(name, name)))
        for name in settings.categories
    ]
    with_extras_df = payments.withColumns(
        {
            extra_feature(name): parse_decimal(_field_text(payments, name))
            for name in settings.extra_cols
        }
        | {
            column: _field_text(payments, name)
            for name, column in category_aliases.items()
        }
    )
    cleaned_df = with_fields(with_extras_df, PAYMENT_FIELDS).withColumns(
        {name: finite_or_null(F.col(name)) for name in NUMERIC_INPUTS}
        | {TIME: as_timestamp(payments, TIME)}
    )
    history_df = history(cleaned_df, settings.rolling_windows).withColumns(
        {
            "_clock": to_local_ntz(
                F.col(TIME), country_timezone(F.col("country"), zones)
            ),
            "avg_amount_user_past": finite_or_null(
                F.try_divide("past_amount_sum", "past_amounts")
            ),
        }
    )
    return history_df.withColumns(
        local_time_parts(F.col("_clock"))
        | _payment_signals(settings)
        | _history_signals()
        | {INDICATORS: drop_array_nulls(F.array(*indicators).cast("array<string>"))}
    )


def _field_text(payments: DataFrame, name: str) -> Column:
    """Return an extra field as a string from its own column or the extras map, or null if it is missing."""
    if name in payments.columns:
        is_boolean = dict(payments.dtypes)[name] == "boolean"
        return (named(name).cast("int") if is_boolean else named(name)).cast("string")
    return (
        F.col(EXTRAS)[name]
        if EXTRAS in payments.columns
        else F.lit(None).cast("string")
    )


def _payment_signals(settings: FeatureSettings) -> dict[str, Column]:
    account_age = F.col("account_age_days")
    distance = F.col("shipping_distance_km")
    security_checks = F.col("avs_match"), F.col("cvv_result")
    return {
        "is_new_account": signals.is_new_account(
            account_age, settings.new_account_days
        ),
        "security_mismatch_score": signals.security_mismatch_score(*security_checks),
        "country_bin_mismatch": signals.mismatch(
            F.col("country"), F.col("bin_country")
        ),
        "distance_amount_ratio": signals.distance_amount_ratio(
            distance, F.col("amount")
        ),
    }


def _history_signals() -> dict[str, Column]:
    amount = F.col("amount")
    payment_count = F.col("past_payments")
    fraud_count = F.col("past_frauds")
    deviation = finite_or_null(amount - F.col("avg_amount_user_past"))
    return {
        "amount_diff_user_avg_past": deviation,
        "amount_diff_user_avg": deviation,
        "amount_delta_prev": zero_non_finite(amount - F.col("previous_amount")),
        "channel_changed": signals.mismatch(
            F.col("channel"), F.col("previous_channel")
        ),
        "time_since_last": (F.unix_micros(TIME) - F.col("previous_micros"))
        / MICROS_PER_SECOND,
        "user_tx_count": payment_count,
        "transaction_count_cum": payment_count + 1,
        "user_fraud_count": fraud_count,
        "user_has_fraud_history": flag(fraud_count > 0),
        "user_fraud_rate": ratio_or_zero(fraud_count, payment_count),
    }
