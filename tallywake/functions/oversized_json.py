"""Rewrite JSON that exceeds Spark's parser limits into parseable JSON that jobs read identically.

The parser's limits are 1,000 digits per number, 50,000 characters per key, 20 million per string
and a nesting depth of 1,000. Oversized parts are validated separately and, if valid, replaced with
short placeholders. Malformed JSON stays malformed.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)

# A long string becomes an object with its chunks under this key, randomized to avoid collisions.
STRING_CHUNKS_KEY = f"pieces{secrets.randbits(63)}"

_LONG_NUMBER = 100
_LONG_STRING = 40_000
_LAYER_DEPTH = 256

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'
_TOKEN_PATTERN = (
    rf'(?s){_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[-0-9][-+.eE0-9]*+|[^-0-9"]++'
)
_BRACKET_OR_CONTENT_PATTERN = rf'(?s)(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|.'
_VALID_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][-+]?[0-9]++)?\z"
_VALID_STRING_PATTERN = r'\A"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_STRING_CHUNK_PATTERN = (
    r'(?:[^"\\]{1,1000}+|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.){1,1000}+'
)


def fit_to_parser_limits(text: Column) -> Column:
    """Replace oversized parts of ``text`` with placeholders; return null on unbalanced brackets."""
    tokens = transform(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), _shorten_token)
    parts = regexp_extract_all(
        concat_ws("", tokens), lit(_BRACKET_OR_CONTENT_PATTERN), 0
    )
    return aggregate(
        parts,
        _nesting_state(lit(0), lit(""), array().cast("array<string>")),
        _update_nesting_state,
        lambda layers: when(layers["depth"] == 0, layers["inner"]),
    )


def _shorten_token(token: Column) -> Column:
    """Replace an oversized number or key with a placeholder, or chunk an oversized string.

    This is safe because such numbers never fit in a bigint and no job reads such keys.
    """
    is_long_string = (length(token) > _LONG_STRING) & token.rlike(_VALID_STRING_PATTERN)
    chunks = concat_ws('","', regexp_extract_all(token, lit(_STRING_CHUNK_PATTERN), 0))
    return (
        when(octet_length(token) <= _LONG_NUMBER, token)
        .when(token.rlike(_VALID_NUMBER_PATTERN), lit(" 0.5 "))
        .when(
            is_long_string & token.endswith(":"),
            format_string('"%s":', sha2(token, 256)),
        )
        .when(
            is_long_string, format_string(f'{{"{STRING_CHUNKS_KEY}":["%s"]}}', chunks)
        )
        .otherwise(token)
    )


def _nesting_state(depth: Column, inner: Column, outer: Column) -> Column:
    """Build the accumulator: depth, the innermost open layer's text and a stack of outer layers."""
    return struct(depth.alias("depth"), inner.alias("inner"), outer.alias("outer"))


def _update_nesting_state(layers: Column, part: Column) -> Column:
    """Advance the nesting state by one bracket or run of content.

    Every layer but the outermost is parsed when it closes, then replaced with ``null`` if it is
    valid or with an invalid token if it is not.
    """
    depth, outer = layers["depth"], layers["outer"]
    depth_delta = (
        when(part.isin("[", "{"), 1).when(part.isin("]", "}"), -1).otherwise(0)
    )
    layer_text = concat(layers["inner"], part)
    placeholder = when(try_parse_json(layer_text).isNull(), " broken ").otherwise(
        " null "
    )
    pushed_state = _nesting_state(
        depth + 1, part, concat(array(layers["inner"]), outer)
    )
    parent_text = concat(get(outer, 0), placeholder)
    popped_state = _nesting_state(
        depth - 1, parent_text, F.slice(outer, 2, size(outer))
    )
    return (
        when(
            (depth > 0) & (depth % _LAYER_DEPTH == 0) & (depth_delta == 1), pushed_state
        )
        .when(
            (depth > 1) & (depth % _LAYER_DEPTH == 1) & (depth_delta == -1),
            popped_state,
        )
        .otherwise(_nesting_state(depth + depth_delta, layer_text, outer))
    )
