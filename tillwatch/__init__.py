"""Card-payment fraud analytics on Spark: profiling, features, models, scoring and explanations."""
