"""Path extraction for the rare JSON objects that exceed the nesting limit of Spark's parser."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from playlog.functions.documents import STRING_PATTERN

_TOKEN_PATTERN = re.compile(rf'{STRING_PATTERN}|[^][{{}}"]++|.', re.DOTALL)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_PATH_BATCH_SIZE = 256


def extract_deep_paths(documents: DataFrame) -> DataFrame:
    """Return the ``shape``, ``path`` and ``json_type`` of every non-root value in each ``text``.

    Text that is not exactly one JSON object yields no rows. Duplicate keys keep the last value.
    """

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def parse_containers(text: str) -> list:
        """List all arrays and objects, root last, replacing nested ones with ``[index]``."""
        containers, stack = [], [[]]
        for token in _TOKEN_PATTERN.findall(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 1:
                flat_json = "".join(stack.pop())
                stack[-1].append(f"[{len(containers)}]")
                containers.append(
                    json.loads(
                        flat_json, parse_int=float, parse_constant=reject_constant
                    )
                )
        has_single_root = len(stack) == 1 and json.loads("".join(stack[0])) == [
            len(containers) - 1
        ]
        return (
            containers if has_single_root and isinstance(containers[-1], dict) else []
        )

    def iter_paths(text: str) -> Iterator[tuple[str, str]]:
        try:
            containers = parse_containers(text)
        except ValueError:
            return
        pending = list(containers[-1].items()) if containers else []
        while pending:
            path, value = pending.pop()
            if isinstance(value, list):
                value = containers[int(value[0])]
                if isinstance(value, dict):
                    pending += [
                        (f"{path}.{key}", child) for key, child in value.items()
                    ]
                else:
                    pending += [(f"{path}[]", child) for child in value]
            yield path, _JSON_TYPES.get(type(value), "null")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        path_rows = (
            (row["shape"], *path) for row in rows for path in iter_paths(row["text"])
        )
        for chunk in batched(path_rows, _PATH_BATCH_SIZE):
            yield pa.record_batch(
                list(zip(*chunk)), names=["shape", "path", "json_type"]
            )

    return documents.mapInArrow(
        process_batches, "shape binary, path string, json_type string"
    )
