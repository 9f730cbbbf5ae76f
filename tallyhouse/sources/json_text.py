"""Strict, lossless JSON parsing with Spark's built-in parser.

By default, the parser ignores anything after the first value and converts numbers through a double even when the target
type is string. To avoid this, the input is wrapped in an envelope that reveals whether it was exactly one complete
value, and its numbers are quoted.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.literals import ColumnOrName, as_column
from tallyhouse.operators.cleaning import evaluate_once

# Standard JSON only. Input that is malformed or does not match the schema goes to the corrupt record field "damage".
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# The key is random, so no input can close the envelope early or inject another one.
_SENTINEL_KEY = f"seal_{uuid4().hex}"

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Each match is anchored to the end of the previous one, so digits inside strings are never matched as numbers.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)


def _quote_numbers(text: ColumnOrName, prefix: str = "") -> Column:
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{prefix}$2"')


def _wrap_in_envelope(text: ColumnOrName) -> Column:
    return _quote_numbers(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":{{"value":'),
            text,
            F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
        )
    )


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: ColumnOrName,
    data_type: str,
    *,
    lenient: bool = False,
) -> DataFrame:
    """Parse a JSON string into ``output_col``, preserving numbers as strings exactly as written.

    The result is null unless the input is exactly one valid value matching ``data_type``. If ``lenient``, input that
    does not match falls back to slower variant parsing, where a type mismatch nulls only the affected field.
    """
    schema = f"struct<{_SENTINEL_KEY}:map<string,{data_type}>,damage:string>"
    df = evaluate_once(
        df,
        **{
            output_col: F.from_json(
                _wrap_in_envelope(text), schema, _STRICT_JSON_OPTIONS
            )
        },
    )
    is_valid = F.isnull(f"{output_col}.damage")
    entries = F.col(output_col)[_SENTINEL_KEY]
    if lenient:
        fallback = F.try_variant_get(
            F.try_parse_json(_wrap_in_envelope(text)), "$", schema
        )
        df = evaluate_once(
            df, **{output_col: F.when(is_valid, F.col(output_col)).otherwise(fallback)}
        )
    is_single_value = (
        is_valid & (F.size(entries) == 2) & F.map_contains_key(entries, _SENTINEL_KEY)
    )
    return df.withColumn(output_col, F.when(is_single_value, entries["value"]))


def add_type_markers(text: ColumnOrName) -> Column:
    """Prefix each string and key in a JSON object or array with ``s``, and quote each number with the prefix ``n``.

    When a nested value is then read as a string, its first character identifies its JSON type.
    """
    return _quote_numbers(
        F.regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', '"s$1'), "n"
    )


def strip_type_markers(fragment: ColumnOrName) -> Column:
    """Restore the JSON of a fragment of :func:`add_type_markers` output that was read as a string."""
    fragment = as_column(fragment)
    quoted = F.regexp_extract(F.to_json(F.array(fragment)), r"(?s)^\[(.*)\]\z", 1)
    text = F.when(
        F.substring(fragment, 1, 1).isin("{", "[", "t", "f"), fragment
    ).otherwise(quoted)
    return F.regexp_replace(text, f'"n([^"]*+)"|(")s({_STRING_TAIL_PATTERN})', "$1$2$3")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _make_node(path: Column, fragment: Column) -> Column:
    return F.struct(path.alias("path"), fragment.alias("part"))


def _has_children(node: Column) -> Column:
    return (
        F.substring(node.part, 1, 1).isin("{", "[") & (F.octet_length(node.part) > 2)
    ).eqNullSafe(True)


def _children(node: Column) -> Column:
    """Return the child nodes of an array or object. Object members are sorted so that duplicate keys are adjacent."""

    def make_child(segment: Column, fragment: Column) -> Column:
        return _make_node(F.concat(node.path, F.lit("/"), segment), fragment)

    def make_member(entry: Column) -> Column:
        key = F.replace(F.substr(entry.key, F.lit(2)), F.lit("~"), F.lit("~0"))
        return make_child(F.replace(key, F.lit("/"), F.lit("~1")), entry.value)

    def with_position(entry: Column, idx: Column) -> Column:
        return F.struct(
            entry.key.alias("key"), idx.alias("place"), entry.value.alias("value")
        )

    def keep_last_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, idx: ~entry.key.eqNullSafe(F.get(entries, idx + 1).key),
        )

    sorted_entries = F.sort_array(
        F.transform(
            F.map_entries(F.from_json(node.part, "map<string,string>")), with_position
        )
    )
    elements = F.transform(
        F.from_json(node.part, "array<string>"),
        lambda x, idx: make_child(idx.cast("string"), x),
    )
    return F.when(
        node.part.startswith("{"),
        F.transform(_bind_once(sorted_entries, keep_last_per_key), make_member),
    ).otherwise(elements)


def leaves(df: DataFrame, keys: Sequence[str], fragment: ColumnOrName) -> DataFrame:
    """Flatten a fragment of :func:`add_type_markers` output to one row per scalar, empty object or empty array.

    ``path`` is the leaf's JSON Pointer. For duplicate keys, the last value is kept. Each value is traversed
    breadth-first within its row, so nesting of any depth needs no shuffle or intermediate table, and one deeply nested
    value does not add iterations for other rows.
    """

    def split_nodes(nodes: Column, *prior_leaves: Column) -> Column:
        leaf_nodes = F.concat(
            *prior_leaves, F.filter(nodes, lambda node: ~_has_children(node))
        )
        return F.struct(
            leaf_nodes.alias("done"), F.filter(nodes, _has_children).alias("open")
        )

    def expand_level(acc: Column, _: Column) -> Column:
        expanded = _bind_once(
            F.flatten(F.transform(acc.open, _children)),
            lambda nodes: split_nodes(nodes, acc.done),
        )
        return F.when(F.size(acc.open) > 0, expanded).otherwise(acc)

    # The number of opening brackets is an upper bound on the nesting depth.
    levels = F.array_repeat(
        F.lit(True), F.coalesce(F.regexp_count(fragment, F.lit(r"[{\[]")), F.lit(0))
    )
    all_leaves = F.aggregate(
        levels,
        split_nodes(F.array(_make_node(F.lit(""), as_column(fragment)))),
        expand_level,
    ).done
    json_type = """case left(part, 1) when 's' then 'string' when 'n' then 'number' when '{' then 'object'
                   when '[' then 'array' else if(part is null, 'null', 'boolean') end as json_type"""
    return df.select(*keys, F.inline(all_leaves)).selectExpr(
        *keys,
        "path",
        json_type,
        "case json_type when 'string' then substr(part, 2) when 'boolean' then part end as text_value",
        "if(json_type = 'number', try_cast(substr(part, 2) as double), null) as number_value",
    )
