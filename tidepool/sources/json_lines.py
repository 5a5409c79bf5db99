"""JSON lines bound to a fixed record type, with a quarantine for non-objects.

Lines are parsed once into Spark's ``VARIANT`` (JVM side, no Python), which
keeps each value's JSON type, so a field is bound only when its JSON type
matches: a string field only from a JSON string, a ``bigint`` field only from
a JSON integer (``31`` binds, ``31.0``, ``31.5`` and ``"31"`` do not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# JSON type names as reported by ``schema_of_variant`` for each bound type.
_JSON_TYPES = {"string": "STRING", "bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}


def parse_objects(lines: DataFrame, line: str, fields: dict[str, str]) -> DataFrame:
    """Non-blank lines with ``_is_object`` and one column per requested field.

    Blank lines are dropped.  ``_is_object`` is false for lines that are not a
    single JSON object (truncated, arrays, bare values): the quarantine.
    """
    # An object may name a field twice; the last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.btrim(F.col(line), F.lit(" \t\r\n"))
    # The parser ignores what follows a value.  Inside an array and inside an object any such rest is an error,
    # or a second element.
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = (F.try_variant_get(in_array, "$[1]", "variant").isNull() & in_array.isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull())
    parsed = lines.where(text != "").select(F.col(line), F.when(alone, F.try_parse_json(text)).alias("_v"))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    cols = []
    for name, typ in fields.items():
        path = f"$.{name}"
        json_type = F.schema_of_variant(F.try_variant_get("_v", path, "variant"))
        cols.append(F.when(is_object & (json_type == _JSON_TYPES[typ]),
                           F.try_variant_get("_v", path, typ)).alias(name))
    return parsed.select(F.col(line), is_object.alias("_is_object"), *cols)


def quarantine(parsed: DataFrame, line: str) -> DataFrame:
    return parsed.where(~F.col("_is_object")).select(line)
