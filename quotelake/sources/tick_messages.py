"""Parse JSON tick messages with strict syntax and type validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, isnotnull, when

from quotelake.functions.text import parse_time
from quotelake.schema import TICKS, TableSpec, to_ddl
from quotelake.sizes import repartition_if_needed

BAD_MESSAGES = TableSpec(
    key_types={"message_id": "bigint"},
    value_types={"reason": "string", "payload": "string"},
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# from_json ignores content after the first value. When wrapped in an array, only a single complete
# value gives a length of 1, and a length of 2 once another element is appended.
_IS_SINGLE_OBJECT_SQL = (
    r"payload RLIKE r'\A\s*\{' "
    "AND json_array_length('[' || payload || ']') = 1 "
    "AND json_array_length('[' || payload || ',0]') = 2"
)


def parse_messages(messages_df: DataFrame, zone: str) -> DataFrame:
    """Parse each ``payload`` into tick columns, plus a rejection ``reason`` that is null if valid.

    Key fields are required, other fields may be missing or null, and unknown fields are ignored.
    Timestamps without an offset are interpreted in ``zone``. Only invalid messages keep a payload.

    ``from_json`` coerces any value to a string, so string fields are parsed as variants, which
    preserve their JSON type. The few messages whose measures fail to parse as numbers fall back to
    a slower, all-variant parse that identifies the error.
    """
    fast_path_types = dict.fromkeys(TICKS.columns, "variant") | dict.fromkeys(
        TICKS.measures, "double"
    )
    fallback_col = _parse_payload(dict.fromkeys(TICKS.columns, "variant"))
    text_fields = {
        name: f"nvl2(careful, careful.{name}, quick.{name})"
        for name in TICKS.columns
        if name not in TICKS.measures
    }
    parsed_df = (
        repartition_if_needed(messages_df)
        .withColumn("quick", _parse_payload(fast_path_types))
        .withColumn("careful", when(isnotnull("quick.unreadable"), fallback_col))
        .selectExpr(
            "*",
            *(
                f"try_cast({expr} AS string) AS {name}_text"
                for name, expr in text_fields.items()
            ),
            *(
                f"nvl2(careful, try_cast(careful.{name} AS double), quick.{name}) AS {name}"
                for name in TICKS.measures
            ),
        )
        .withColumns({name: _parse_text_field(name, zone) for name in text_fields})
    )

    is_well_formed = f"{_IS_SINGLE_OBJECT_SQL} AND careful.unreadable IS NULL"
    checks = {"not one complete JSON object": f"({is_well_formed}) IS NOT TRUE"}
    for name, expr in text_fields.items():
        checks[f"{name} is not a string"] = _has_other_type(expr, "STRING")
    for name in TICKS.measures:
        numeric_types = "BIGINT", "DECIMAL", "DOUBLE"
        checks[f"{name} is not a number"] = _has_other_type(
            f"careful.{name}", *numeric_types
        )
    checks |= {f"{name} is missing": f"{name}_text IS NULL" for name in TICKS.key}
    for name in TICKS.times:
        checks[f"{name} is not a valid time"] = (
            f"{name} IS NULL AND {name}_text IS NOT NULL"
        )
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return parsed_df.withColumn("reason", F.expr(f"CASE {cases} END")).selectExpr(
        "message_id", *TICKS.columns, "reason", "nvl2(reason, payload, NULL) AS payload"
    )


def _parse_payload(types: dict[str, str]) -> Column:
    return from_json(
        "payload", to_ddl(types | {"unreadable": "string"}), _STRICT_JSON_OPTIONS
    )


def _parse_text_field(name: str, zone: str) -> Column:
    text_col = col(f"{name}_text")
    return (
        parse_time(text_col, zone, fraction=True) if name in TICKS.times else text_col
    )


def _has_other_type(variant: str, *allowed: str) -> str:
    """Return a SQL predicate matching a non-null variant whose type is not in ``allowed``."""
    return f"substring_index(schema_of_variant({variant}), '(', 1) NOT IN {(*allowed, 'VOID')}"
