"""DuckDB SQL fragments shared by the SQL equivalents of several queries."""

from collections.abc import Sequence

from tillwatch.schema import CATEGORIES, NUMERIC_INPUTS

UTC_TIME_SQL = r"""
    CASE WHEN regexp_full_match(transaction_time,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
    THEN try_cast(regexp_extract(transaction_time, '^.{19}(\.\d+)?') AS TIMESTAMP) - to_minutes(
        CASE WHEN regexp_matches(transaction_time, '[+-]\d\d:\d\d$')
        THEN if(transaction_time[-6] = '-', -1, 1)
            * (60 * transaction_time[-5:-4]::INT + transaction_time[-2:]::INT)
        ELSE 0 END)
    END"""

RATES_SQL = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_fraud,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_fraud,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_fraud"""

DISTINCT_INCOMING_SQL = "(SELECT DISTINCT * FROM incoming_payments)"


def finite_sql(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN {expr} END"


def per_column_sql(template: str, columns: Sequence[str], separator: str = ", ") -> str:
    """Render a template per column, substituting ``{name}``, ``{finite}`` and ``{place}`` (the column index)."""
    return separator.join(
        template.format(name=name, finite=finite_sql(name), place=position)
        for position, name in enumerate(columns)
    )


def unpivot_numeric_sql(columns: Sequence[str], condition: str = "true") -> str:
    """Build a subquery that unpivots finite ``payments`` values to ``(column_name, is_fraud, value)``."""
    template = f"""
        SELECT '{{name}}' AS column_name, is_fraud, {{name}}::DOUBLE AS value
        FROM payments WHERE isfinite({{name}}::DOUBLE) AND {condition}"""
    return f"({per_column_sql(template, columns, ' UNION ALL ')})"


def unpivot_levels_sql(columns: Sequence[str]) -> str:
    """Build a subquery that unpivots ``payments`` columns to ``(column_name, place, is_fraud, level)``."""
    template = """
        SELECT '{name}' AS column_name, {place} AS place, is_fraud, {name} AS level FROM payments"""
    return f"({per_column_sql(template, columns, ' UNION ALL ')})"


def outcomes_sql(threshold: str) -> str:
    """Build aggregates for the confusion matrix counts of ``score`` at a threshold."""
    return f"""
        count(*) FILTER (is_fraud = 1 AND score >= {threshold}) AS tp,
        count(*) FILTER (is_fraud = 0 AND score >= {threshold}) AS fp,
        count(*) FILTER (is_fraud = 1 AND score < {threshold}) AS fn,
        count(*) FILTER (is_fraud = 0 AND score < {threshold}) AS tn"""


def rolling_counts_sql(source: str) -> str:
    """Build a subquery that adds each payment's UTC timestamp, finite amount (``paid``) and three rolling counts."""
    count_exprs = ", ".join(
        f"""CASE WHEN user_id IS NULL OR utc_time IS NULL THEN 0 ELSE count(paid) OVER (
            PARTITION BY user_id ORDER BY epoch_us(utc_time)
            RANGE BETWEEN {hours * 3_600_000_000} PRECEDING AND 1 PRECEDING) END AS tx_last_{name}"""
        for name, hours in (("24h", 24), ("7d", 168), ("30d", 720))
    )
    return f"""(
        SELECT *, {count_exprs}
        FROM (SELECT *, {UTC_TIME_SQL} AS utc_time, {finite_sql("amount")} AS paid FROM {source}))"""


def features_sql(source: str) -> str:
    """Build a subquery that adds all features to labelled payments, leaving missing values null."""
    return f"""(
        SELECT * REPLACE ({per_column_sql("{finite} AS {name}", NUMERIC_INPUTS)}),
            hour(clock)::INT AS hour_local,
            (isodow(clock) - 1)::INT AS dayofweek_local,
            day(clock)::INT AS day_local,
            if(hour(clock) NOT BETWEEN 6 AND 21, 1, 0) AS is_night,
            avg(paid) OVER earlier AS avg_amount_user_past,
            paid - avg(paid) OVER earlier AS amount_diff_user_avg,
            paid - avg(paid) OVER earlier AS amount_diff_user_avg_past,
            coalesce(paid - lag(paid) OVER earlier, 0) AS amount_delta_prev,
            if(account_age_days < 30, 1, 0) AS is_new_account,
            if(avs_match = 0, 1, 0) + if(cvv_result = 0, 1, 0) AS security_mismatch_score,
            if(country = bin_country, 0, 1) AS country_bin_mismatch,
            {finite_sql("shipping_distance_km / nullif(paid + 1, 0)")} AS distance_amount_ratio,
            if(channel = lag(channel) OVER earlier, 0, 1) AS channel_changed,
            (epoch_us(utc_time) - lag(epoch_us(utc_time)) OVER earlier) / 1e6 AS time_since_last,
            list_filter([{per_column_sql("'{name}_' || {name}", CATEGORIES)}], lambda v: v IS NOT NULL)
                AS indicators,
            count(*) OVER earlier AS user_tx_count,
            count(*) OVER earlier + 1 AS transaction_count_cum,
            count(*) FILTER (is_fraud = 1) OVER earlier AS user_fraud_count,
            if(user_fraud_count > 0, 1, 0) AS user_has_fraud_history,
            coalesce(user_fraud_count / nullif(user_tx_count, 0), 0) AS user_fraud_rate
        FROM (
            SELECT *, timezone(coalesce(zone_name, 'UTC'), timezone('UTC', utc_time)) AS clock,
                if(user_id IS NULL, row_number() OVER (), 0) AS loner
            FROM {rolling_counts_sql(source)} LEFT JOIN country_zones USING (country))
        WINDOW earlier AS (
            PARTITION BY user_id, loner ORDER BY utc_time NULLS LAST, transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def scores_sql(
    source: str, model: str, numeric_columns: Sequence[str], fill_value: str = "0"
) -> str:
    """Build a subquery that adds a stored model's ``fraud_proba`` to labelled payments.

    Missing feature values are replaced with ``fill_value``.
    """
    map_entries = per_column_sql(
        f"'{{name}}': coalesce({{name}}::DOUBLE, {fill_value})", numeric_columns
    )
    return f"""(
        WITH RECURSIVE
        given AS MATERIALIZED (SELECT *, row_number() OVER () AS row_key FROM {source}),
        inputs AS MATERIALIZED (
            SELECT row_key, unnest(map_keys(numbers) || indicators) AS feature,
                unnest(map_values(numbers) || list_transform(indicators, lambda v: 1.0)) AS value
            FROM (SELECT row_key, indicators, MAP {{{map_entries}}} AS numbers FROM {features_sql("given")})),
        steps AS MATERIALIZED (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
            FROM model_trees WHERE model = '{model}'),
        walk(row_key, tree_id, place) AS (
            SELECT row_key, unnest((SELECT list(DISTINCT tree_id) FROM steps)), 0 FROM given
            UNION ALL
            SELECT w.row_key, w.tree_id, CASE
                WHEN i.row_key IS NOT NULL AND i.value IS NULL THEN missing_child
                WHEN coalesce(i.value, 0) < split_value THEN yes_child ELSE no_child END
            FROM walk w JOIN steps s USING (tree_id, place)
            LEFT JOIN inputs i ON i.row_key = w.row_key AND i.feature = s.feature
            WHERE s.feature IS NOT NULL),
        margins AS (
            SELECT row_key, '{model}' AS model, sum(leaf_value) AS leaves
            FROM walk JOIN steps USING (tree_id, place) GROUP BY row_key)
        SELECT given.* EXCLUDE (row_key), 1 / (1 + exp(-base_margin - leaves)) AS fraud_proba,
            coalesce(default_threshold, 0.5) AS threshold
        FROM given JOIN margins USING (row_key) JOIN model_bundles USING (model))"""


def ranking_sql(source: str, group_by: str) -> str:
    """Build a subquery of class counts per distinct ``score``, with cumulative and overall totals per group."""
    return f"""(
        SELECT *, sum(frauds) OVER above AS tp, sum(legit) OVER above AS fp,
            sum(frauds) OVER whole AS all_frauds, sum(legit) OVER whole AS all_legit,
            lead((frauds, legit)) OVER above AS next_counts, row_number() OVER above AS place
        FROM (
            SELECT {group_by}, score, sum(is_fraud) AS frauds, sum(1 - is_fraud) AS legit
            FROM {source} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {group_by}), above AS (PARTITION BY {group_by} ORDER BY score DESC))"""


def auc_sql(source: str, group_by: str) -> str:
    """Build a subquery of class counts, ROC AUC and average precision per group."""
    return f"""(
        SELECT {group_by}, sum(frauds)::BIGINT AS frauds, sum(legit)::BIGINT AS legit,
            sum(legit * (tp - frauds / 2) / nullif(all_frauds * all_legit, 0)) AS roc_auc,
            sum(frauds / nullif(all_frauds, 0) * tp / (tp + fp)) AS pr_auc
        FROM {ranking_sql(source, group_by)} GROUP BY {group_by})"""
