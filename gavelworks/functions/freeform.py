"""Normalisation of JSON records whose schema is unknown when the plan is built.

Applies the same rules as :mod:`gavelworks.functions.normalise`, but requires a Python UDF: column
expressions cannot recurse to an unknown depth, and a variant preserves neither key order nor
number formatting.
"""

from __future__ import annotations

import json
import re
from contextlib import suppress

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavelworks.functions import ColumnOrName
from gavelworks.functions.text import UNSAFE_TEXT


def normalise_json(text: ColumnOrName) -> Column:
    """Normalise a JSON object string of any depth; return null for any other input."""
    # Define all UDF helpers locally so that they are serialised with the tasks and executors
    # do not need this package installed.
    unsafe_pattern = re.compile(UNSAFE_TEXT)
    token_pattern = re.compile(r'"(?:[^"\\]++|\\.)*+"|[^][{}"]++|.', re.DOTALL)

    def serialise_value(value: object) -> str:
        if isinstance(value, bytes):
            return value.decode()
        if isinstance(value, str):
            return json.dumps(unsafe_pattern.sub(" ", value))
        if isinstance(value, list):
            return (
                "[" + ", ".join([serialise_value(element) for element in value]) + "]"
            )
        return json.dumps(value)

    def serialise_object(pairs: list[tuple[str, object]]) -> str:
        return (
            "{"
            + ", ".join(
                f"{json.dumps(name)}: {serialise_value(value)}" for name, value in pairs
            )
            + "}"
        )

    def parse(record: str, placeholders: list[str | bytes]) -> str | list:
        """Parse JSON, replacing each NaN with the next placeholder value.

        NaN is not valid JSON, so having more NaNs than placeholders is an error.
        """
        values = placeholders[::-1]
        # Keep numbers as raw bytes to preserve their original formatting.
        return json.loads(
            record,
            object_pairs_hook=serialise_object,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=lambda _: values.pop(),
        )

    def parse_iteratively(record: str) -> str:
        """Parse without recursion, replacing each completed array or object with a NaN marker."""
        stack: list[tuple[list[str], list[str | bytes]]] = [([], [])]
        for token in token_pattern.findall(record):
            if token in ("[", "{"):
                stack.append(([], []))
            stack[-1][0].append(token)
            if token in ("]", "}"):
                container_tokens, placeholders = stack.pop()
                value = parse("".join(container_tokens), placeholders)
                stack[-1][0].append("NaN")
                stack[-1][1].append(
                    serialise_value(value).encode() if token == "]" else value
                )
        ((root_tokens, placeholders),) = stack
        return parse("".join(root_tokens), placeholders)

    def normalise(record: str | None) -> str | None:
        if record is None or not record.lstrip().startswith("{"):
            return None
        with suppress(ValueError, IndexError):
            try:
                return parse(record, [])
            except RecursionError:
                return parse_iteratively(record)
        return None

    return F.udf(normalise, "string", useArrow=True)(text)
