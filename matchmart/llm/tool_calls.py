"""Format chats as canonical JSON, with tool calls matched to results, sorted and validated.

Uses only built-in expressions and joins. Rows are grouped by message or by call, never by
conversation, so conversations may be arbitrarily long. Calls and results are split off first, so
other messages are not involved in matching them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm import json_schema
from matchmart.llm.expressions import labels_where, let
from matchmart.llm.selection import deduplicate_rows
from matchmart.operators.checks import union_all
from matchmart.operators.lookups import lookup
from matchmart.sources.scratch import materialize

_CONTENT_COLUMNS = ["role", "text", "tool_calls", "tool_call_id"]
_MESSAGE_KEY = ["conv_id", "message"]
_CALL_KEY = ["conv_id", "id"]
_REFERENCE_PATTERN = r"\$\{([^{}]+)\}"


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per message, with the results of its tool calls appended.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (structs of ``id``,
    ``name`` and JSON ``arguments``) and ``tool_call_id``, which links a ``tool`` message to a call
    in the same conversation. ``${id}`` within arguments references that call's result.
    ``tools`` has each tool's ``name`` and the JSON Schema of its ``parameters``.

    Returns ``conv_id``, ``turn``, ``role``, ``n_calls``, sorted ``problems``, ``valid`` (no
    problems), and ``json``: a compact array of the message and its results, with sorted keys and
    null fields omitted. Calls follow their dependencies and otherwise keep their original order.

    Invalid records are flagged, not dropped. A call can be flagged for ``missing_id``,
    ``duplicate_id``, ``missing_result``, ``unknown_tool``, ``invalid_json``, a schema violation, an
    ``unmet_reference`` to a nonexistent call or a later message, or being blocked by a ``cycle``.
    An unmatched result keeps its own row as an ``orphan_result`` or ``duplicate_result``.

    Identical rows are deduplicated. Among calls or results sharing an id, the lowest turn takes
    precedence (nulls first), with ties broken by content. Null ``conv_id`` values form a single
    conversation. A duplicated tool uses its lexicographically smallest schema, and a tool without a
    parseable schema accepts any arguments. Text is never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    input_df = messages.select("conv_id", "turn", *_CONTENT_COLUMNS)
    is_result = F.col("role").eqNullSafe("tool")
    uses_tools = is_result | (F.coalesce(F.array_size("tool_calls"), F.lit(0)) > 0)
    digest = F.unhex(
        F.substring(F.sha2(_to_json(F.struct(*_CONTENT_COLUMNS)), 256), 1, 32)
    )
    message_id = F.struct("turn", digest.alias("digest")).alias("message")
    tool_messages = materialize(
        input_df.filter(uses_tools).select("conv_id", message_id, *_CONTENT_COLUMNS)
    )

    calls = _explode_calls(tool_messages.filter(~is_result))
    results = tool_messages.filter(is_result).withColumnRenamed("tool_call_id", "id")
    links = materialize(_match_calls_to_results(calls, results))

    plain_messages = deduplicate_rows(input_df.filter(~uses_tools)).withColumn(
        "message", F.struct("turn")
    )
    plain_output = _select_output(
        plain_messages,
        F.array(_to_json(F.struct(F.col("text").alias("content"), "role"))),
    )
    return plain_output.union(_build_exchanges(calls, links, tools)).union(
        _unmatched_results(results, links)
    )


def build_transcripts(formatted_df: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Concatenate formatted messages into one JSON array per ``conv_id`` and ``part``, in turn order.

    A new part starts every ``turns_per_part`` turn numbers to limit row size.
    """
    parts = formatted_df.groupBy(
        "conv_id", F.expr(f"turn div {turns_per_part}").alias("part")
    )
    sorted_json = F.sort_array(F.collect_list(F.struct("turn", "json")))["json"]
    elements = F.transform(
        sorted_json, lambda array: F.substring(array, 2, F.length(array) - 2)
    )
    return parts.agg(
        F.bool_and("valid").alias("valid"), _json_array(elements).alias("json")
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with the ids it ``needs`` and the subset ``outside`` its message.

    Each message's first call stores the role and text in ``opening`` to avoid a join.
    """
    calls = messages.select("*", F.posexplode("tool_calls").alias("place", "call"))
    references = F.regexp_extract_all("call.arguments", F.lit(_REFERENCE_PATTERN))
    dependencies = F.coalesce(F.array_distinct(references), F.array())
    return calls.select(
        *(*_MESSAGE_KEY, "place", "call.id", "call.name", "call.arguments"),
        dependencies.alias("needs"),
        F.array_except(dependencies, "tool_calls.id").alias("outside"),
        F.when(F.col("place") == 0, F.struct("role", "text")).alias("opening"),
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call and first result per call key, so duplicate ids cannot fan out joins."""
    keyed_calls = calls.filter("id IS NOT NULL").selectExpr(
        *_CALL_KEY, "struct(message, place) AS call"
    )
    keyed_results = results.selectExpr(*_CALL_KEY, "struct(message, text) AS result")
    by_id = union_all([keyed_calls, keyed_results]).groupBy(*_CALL_KEY)
    return by_id.agg(
        F.min("call").alias("first_call"),
        F.min("result").alias("answer"),
        F.expr("min(result).message < max(result.message) AS answered_again"),
    )


def _build_exchanges(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    """Format each message that calls tools, followed by its results in call order."""
    combined_df = union_all(
        [_validate_calls(calls, links, tools), _unresolved_references(calls, links)]
    )
    # collect_set deduplicates repeated messages before the shuffle.
    aggregated_df = combined_df.groupBy(*_MESSAGE_KEY).agg(
        F.min("opening").alias("opening"),
        F.sort_array(F.collect_set("call")).alias("calls"),
        F.collect_set("unmet").alias("unmet"),
    )
    exchanges = aggregated_df.select(*_MESSAGE_KEY, "opening.*", "calls", "unmet")
    exchanges = exchanges.select(
        "*", F.inline(F.array(_topological_sort(F.col("calls"))))
    )

    def format_call(call: Column) -> Column:
        raw_arguments = call["arguments"]
        arguments = F.coalesce(
            F.try_parse_json(raw_arguments), raw_arguments.cast("variant")
        ).alias("arguments")
        return F.struct(arguments, call["id"].alias("id"), call["name"].alias("name"))

    sorted_calls = F.concat("ready", "stuck")
    tool_calls = F.transform(sorted_calls, format_call).alias("tool_calls")
    message = _to_json(F.struct(F.col("text").alias("content"), "role", tool_calls))
    problems = F.concat(
        F.flatten("calls.problems"),
        "unmet",
        F.transform("stuck", lambda call: _format_problem(call["id"], F.lit("cycle"))),
    )
    json_messages = F.array_prepend(F.array_compact(sorted_calls["result"]), message)
    return _select_output(exchanges, json_messages, problems, F.size("calls"))


def _validate_calls(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each call as a struct with its JSON result and call-level validation errors."""
    schemas = tools.groupBy("name").agg(
        F.expr("min(coalesce(parameters, '{}')) AS schema")
    )
    linked_calls = lookup(
        calls, links.hint("shuffle_hash"), _CALL_KEY, "left", match_nulls=True
    )
    calls_with_schema = lookup(linked_calls, schemas, ["name"], "left")
    is_first = F.col("first_call").eqNullSafe(F.struct("message", "place"))
    arguments = F.try_parse_json("arguments")
    call_errors = labels_where(
        (F.isnull("id"), "missing_id"),
        (F.isnotnull("id") & ~is_first, "duplicate_id"),
        (is_first & F.isnull("answer"), "missing_result"),
        (F.isnull("schema"), "unknown_tool"),
        (arguments.isNull(), "invalid_json"),
    )
    schema_errors = json_schema.violations(arguments, F.try_parse_json("schema"))
    errors = F.concat(
        call_errors, F.coalesce(F.when(arguments.isNotNull(), schema_errors), F.array())
    )
    problems = F.transform(
        errors, lambda label: _format_problem(F.col("id"), label)
    ).alias("problems")
    has_result = is_first & F.isnotnull("answer")
    result = F.when(
        has_result, _result_json(F.col("answer.text"), F.col("name"))
    ).alias("result")
    call = F.struct("place", "id", "name", "arguments", "needs", result, problems)
    return calls_with_schema.select(*_MESSAGE_KEY, "opening", call.alias("call"))


def _unresolved_references(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return references that do not resolve to a call in the same or an earlier message."""
    references = calls.selectExpr(
        *_MESSAGE_KEY, "id AS caller", "explode(outside) AS id"
    )
    joined_df = lookup(
        references,
        links.select(*_CALL_KEY, "first_call"),
        _CALL_KEY,
        "left",
        match_nulls=True,
    )
    unresolved_df = joined_df.filter(
        "first_call IS NULL OR first_call.message > message"
    )
    problem = _format_problem(
        F.col("caller"), F.concat(F.lit("unmet_reference:"), "id")
    )
    return unresolved_df.select(*_MESSAGE_KEY, problem.alias("unmet"))


def _topological_sort(calls: Column) -> Column:
    """Run Kahn's algorithm by level, returning sorted (``ready``) and cycle-blocked (``stuck``) calls.

    Earlier messages are already complete, so only the calls within one message (one row) need sorting.
    """

    def make_state(ready: Column, blocked: Column) -> Column:
        return F.struct(ready.alias("ready"), blocked.alias("stuck"))

    def process_level(acc: Column, _: Column) -> Column:
        def split_pending(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return F.arrays_overlap(call["needs"], pending_ids)

            unblocked = F.filter(acc["stuck"], lambda call: ~is_blocked(call))
            return make_state(
                F.concat(acc["ready"], unblocked), F.filter(acc["stuck"], is_blocked)
            )

        return let(F.array_compact(acc["stuck"]["id"]), split_pending)

    return F.aggregate(calls, make_state(F.slice(calls, 1, 0), calls), process_level)


def _unmatched_results(results: DataFrame, links: DataFrame) -> DataFrame:
    """Return results that have no matching call or whose call already has a result."""
    invalid_links = links.filter("first_call IS NULL OR answered_again")
    accepted_results = invalid_links.selectExpr(
        *_CALL_KEY, "nvl2(first_call, answer.message, NULL) AS answer"
    )
    is_unmatched = F.expr("NOT answer <=> message")
    unmatched_df = lookup(
        results, accepted_results, _CALL_KEY, where=is_unmatched, match_nulls=True
    ).distinct()
    label = F.when(F.isnull("answer"), "orphan_result").otherwise("duplicate_result")
    message = _result_json(F.col("text"), F.lit(None).cast("string"))
    return _select_output(
        unmatched_df, F.array(message), F.array(_format_problem(F.col("id"), label))
    )


def _select_output(
    df: DataFrame,
    json_messages: Column,
    problems: Column | None = None,
    n_calls: Column | None = None,
) -> DataFrame:
    problems = (
        F.array().cast("array<string>") if problems is None else F.sort_array(problems)
    )
    return df.select(
        "conv_id",
        "message.turn",
        "role",
        (F.lit(0) if n_calls is None else n_calls).alias("n_calls"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
        _json_array(json_messages).alias("json"),
    )


def _result_json(text: Column, name: Column) -> Column:
    role = F.lit("tool").alias("role")
    tool_call_id = F.col("id").alias("tool_call_id")
    return _to_json(
        F.struct(text.alias("content"), name.alias("name"), role, tool_call_id)
    )


def _format_problem(call_id: Column, label: Column) -> Column:
    return F.concat_ws(" ", call_id, label)


def _to_json(fields: Column) -> Column:
    return F.to_json(fields, {"ignoreNullFields": "true"})


def _json_array(elements: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))
