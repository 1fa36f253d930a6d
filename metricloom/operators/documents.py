"""Parse messages once into ``VARIANT`` documents, inferring keys and JSON types from the payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from metricloom.functions.json_text import parse_variant
from metricloom.functions.names import disambiguate_names
from metricloom.functions.times import from_epoch_seconds, to_epoch_seconds
from metricloom.functions.values import finite, quoted
from metricloom.operators.snapshots import MESSAGE_ID, TIME_KEY, payload_text

JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
# Maximum number of digits that a variant can store without losing precision.
MAX_DECIMAL_PRECISION = 38

# Maps prefixes of the SQL type names that Spark infers to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
    "VARIANT": "mixed",
}


def encode_typed(snapshots: DataFrame) -> DataFrame:
    """Encode like :func:`metricloom.operators.snapshots.encode`, but with JSON numbers, so readers need no schema.

    Numbers keep their value but not their formatting. Values that are not valid JSON numbers, such as ``NaN``, stay strings.
    """

    def to_variant(_: Column, text: Column) -> Column:
        is_number = (
            text.rlike(JSON_NUMBER_PATTERN)
            & (F.length(text) <= MAX_DECIMAL_PRECISION)
            & finite(text).isNotNull()
        )
        return F.when(is_number, F.parse_json(text)).otherwise(text.cast("variant"))

    time_entry = F.create_map(
        F.lit(TIME_KEY), F.parse_json(to_epoch_seconds("snapshot_ts"))
    )
    payload = F.to_json(
        F.map_concat(time_entry, F.transform_values("values", to_variant))
    )
    return snapshots.select(
        "server_id",
        "tick",
        F.when(F.col("snapshot_ts").isNotNull(), payload).alias("payload"),
    )


def decode_documents(messages: DataFrame) -> DataFrame:
    """Add the parsed ``document``, its ``snapshot_ts`` if the time is numeric, and a ``problem`` code if invalid.

    The entire payload must be a UTF-8 JSON object with no duplicate keys. Supports streaming DataFrames.
    """
    parsed = messages.withColumn("document", parse_variant(payload_text()))
    is_object = F.col("payload").cast("string").rlike(r"\A\s*\{")
    error_code = (
        F.when(F.col("document").isNotNull(), F.when(~is_object, "not_object"))
        .when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "no_payload")
        .when(payload_text().isNull(), "not_utf8")
        .otherwise("not_json")
    )
    validated = parsed.withColumn("problem", error_code)
    validated = validated.withColumn(
        "document", F.when(F.col("problem").isNull(), F.col("document"))
    )
    time_value = F.variant_get("document", f"$.{TIME_KEY}", "variant")
    is_number = json_type(F.schema_of_variant(time_value)) == "number"
    return validated.withColumn(
        "snapshot_ts", F.when(is_number, from_epoch_seconds(F.to_json(time_value)))
    )


def json_type(sql_type: Column) -> Column:
    """Map the SQL type inferred for variants to a JSON type, or ``mixed`` if they have no common type."""
    (first_prefix, json_type), *remaining = _JSON_TYPES.items()
    case_expr = F.when(sql_type.startswith(first_prefix), json_type)
    for prefix, json_type in remaining:
        case_expr = case_expr.when(sql_type.startswith(prefix), json_type)
    return case_expr


def explode_members(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` plus ``key`` and variant ``value`` for each member; both are null if a document has none."""
    entries = F.col("document").cast("map<string, variant>")
    return documents.select(*columns, F.explode_outer(entries).alias("key", "value"))


def explode_typed_members(documents: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`explode_members`, but with ``json_type`` and the value in ``number`` if numeric, otherwise in ``text``."""
    members = explode_members(documents, *columns).withColumn(
        "sql_type", F.schema_of_variant("value")
    )
    members = members.withColumn("json_type", json_type(F.col("sql_type")))
    number = F.when(
        F.col("json_type") == "number", F.col("value").cast("double")
    ).alias("number")
    text = F.when(F.col("json_type") != "number", F.col("value").cast("string")).alias(
        "text"
    )
    return members.select(*columns, "key", "json_type", number, text)


def infer_key_types(documents: DataFrame) -> DataFrame:
    """Infer each key's narrowest ``sql_type`` and its ``json_type``, with usage counts and first and last seen times."""
    grouped = (
        explode_members(documents, "server_id", "broker_ts")
        .filter(F.col("key").isNotNull())
        .groupBy("key")
    )
    key_stats = grouped.agg(
        F.schema_of_variant_agg("value").alias("sql_type"),
        F.count("*").alias("n_messages"),
        F.count_distinct("server_id").alias("n_servers"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    return key_stats.select(
        "key",
        "sql_type",
        json_type(F.col("sql_type")).alias("json_type"),
        *key_stats.columns[2:],
    )


def build_inferred_table(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per message and one column per key, in byte order, typed by :func:`infer_key_types`.

    Keys with nested or mixed values remain variants. The input is scanned twice, so materialize it first.
    """
    key_types = infer_key_types(documents).filter(F.col("key") != TIME_KEY)
    sql_type = F.when(
        F.col("json_type").isin("string", "number", "boolean"), F.col("sql_type")
    ).otherwise("VARIANT")
    ddl_by_key = dict(sorted(key_types.select("key", sql_type).collect()))
    data_types = {ddl: DataType.fromDDL(ddl) for ddl in set(ddl_by_key.values())}
    named_schema = StructType(
        [StructField(key, data_types[ddl]) for key, ddl in ddl_by_key.items()]
    )
    positional_schema = StructType(
        [
            StructField(f"key_{index}", field.dataType)
            for index, field in enumerate(named_schema)
        ]
    )
    column_names = disambiguate_names(ddl_by_key, (*MESSAGE_ID, "snapshot_ts"))
    typed_df = documents.withColumn(
        "typed", F.col("document").cast(named_schema).cast(positional_schema)
    )
    select_exprs = (
        f"typed.key_{index} as {quoted(name)}"
        for index, name in enumerate(column_names)
    )
    return typed_df.selectExpr(*MESSAGE_ID, "snapshot_ts", *select_exprs)
