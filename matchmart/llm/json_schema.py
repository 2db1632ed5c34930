"""Validate JSON values against JSON Schemas, both given as variant columns.

Supports ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``,
``required``, ``properties``, ``additionalProperties`` and ``items``, nested to any depth. Other
keywords are ignored, as the specification prescribes for unknown keywords.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.llm.expressions import labels_where, let, positions

_NODES_TYPE = "array<struct<path: string, value: variant, schema: variant>>"
_OBJECT_TYPE = "map<string, variant>"
# Maps a JSON value's first character to its type. Any other character starts a number.
_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def violations(value: Column, schema: Column) -> Column:
    """Return an array of schema violations as ``keyword:path``, e.g. ``type:$.tags[1]``."""

    def validate_level(state: Column, _: Column) -> Column:
        nodes = state["nodes"]
        errors = F.concat(
            state["found"], F.flatten(F.transform(nodes, _node_violations))
        )
        return _make_state(F.flatten(F.transform(nodes, _child_nodes)), errors)

    # The number of objects in a schema is an upper bound on its nesting depth.
    levels = positions(F.regexp_count(F.to_json(schema), F.lit(r"\{")) + 1)
    initial_state = _make_state(
        F.array(_make_node(F.lit("$"), value, schema)), F.array().cast("array<string>")
    )
    return F.aggregate(
        levels, initial_state, validate_level, lambda state: state["found"]
    )


def _make_state(nodes: Column, errors: Column) -> Column:
    return F.struct(nodes.alias("nodes"), errors.alias("found"))


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_keyword(node: Column, keyword: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{keyword}", data_type)


def _get_value(node: Column, data_type: str) -> Column:
    return F.try_variant_get(node["value"], "$", data_type)


def _child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element that has a subschema."""

    def make_property_node(entry: Column) -> Column:
        declared = F.try_element_at(
            _get_keyword(node, "properties", _OBJECT_TYPE), entry["key"]
        )
        schema = F.coalesce(
            declared, _get_keyword(node, "additionalProperties", "variant")
        )
        return _make_node(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def make_element_node(value: Column, index: Column) -> Column:
        path = F.format_string("%s[%d]", node["path"], index)
        return _make_node(path, value, _get_keyword(node, "items", "variant"))

    children = F.coalesce(
        F.transform(F.map_entries(_get_value(node, _OBJECT_TYPE)), make_property_node),
        F.transform(_get_value(node, "array<variant>"), make_element_node),
        F.array().cast(_NODES_TYPE),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _node_violations(node: Column) -> Column:
    def check_constraints(json_type: Column) -> Column:
        number = F.when(json_type == "number", _get_value(node, "double"))
        length = F.when(json_type == "string", F.length(_get_value(node, "string")))
        single_type = F.array(_get_keyword(node, "type", "string"))
        allowed_types = F.coalesce(
            _get_keyword(node, "type", "array<string>"), single_type
        )
        is_integer = F.coalesce(number % 1 == 0, F.lit(False))
        enum_values = F.transform(
            _get_keyword(node, "enum", "array<variant>"), lambda v: F.to_json(v)
        )
        failed_keywords = labels_where(
            (
                F.try_variant_get(node["schema"], "$", "boolean") == F.lit(False),
                "unexpected",
            ),
            (
                ~F.exists(
                    allowed_types,
                    lambda name: (name == json_type)
                    | ((name == "integer") & is_integer),
                ),
                "type",
            ),
            (~F.array_contains(enum_values, F.to_json(node["value"])), "enum"),
            (number < _get_keyword(node, "minimum", "double"), "minimum"),
            (number > _get_keyword(node, "maximum", "double"), "maximum"),
            (length < _get_keyword(node, "minLength", "long"), "minLength"),
            (length > _get_keyword(node, "maxLength", "long"), "maxLength"),
        )
        return F.transform(
            failed_keywords, lambda keyword: F.concat_ws(":", keyword, node["path"])
        )

    type_map = F.create_map(
        *(F.lit(part) for pair in _TYPES_BY_FIRST_CHAR.items() for part in pair)
    )
    first_char = F.substring(F.to_json(node["value"]), 1, 1)
    json_type = F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))
    present_keys = F.map_keys(_get_value(node, _OBJECT_TYPE))
    missing_keys = F.array_except(
        _get_keyword(node, "required", "array<string>"), present_keys
    )
    required_errors = F.transform(
        missing_keys, lambda key: F.format_string("required:%s.%s", node["path"], key)
    )
    return F.concat(
        let(json_type, check_constraints), F.coalesce(required_errors, F.array())
    )
