"""Fake search index senders that write each batch to a file."""

import json
from collections.abc import Callable
from pathlib import Path
from time import time_ns
from uuid import uuid4

from forgelens.sinks.bulk import Sender


def make_file_sender(batch_dir: Path) -> Sender:
    def send(batch: str) -> None:
        (batch_dir / f"{time_ns()}-{uuid4().hex}").write_bytes(batch.encode())

    return send


def make_responding_sender(
    batch_dir: Path, get_status: Callable[[str], int | None]
) -> Sender:
    """Create a sender that records each batch and responds with a status per document id.

    The sender raises ``ConnectionError`` if ``get_status`` returns ``None`` for any id.
    """
    record_batch = make_file_sender(batch_dir)

    def send(batch: str) -> str:
        record_batch(batch)
        items = [
            line for line in map(json.loads, batch.split("\n")[:-1]) if len(line) == 1
        ]
        for metadata in (metadata for item in items for metadata in item.values()):
            metadata["status"] = get_status(metadata["_id"])
            if metadata["status"] is None:
                raise ConnectionError("no response")
            if metadata["status"] == 400:
                metadata["error"] = {
                    "type": "bad_field",
                    "reason": f"see {metadata['_id']}",
                }
        return json.dumps({"items": items})

    return send


def received(batch_dir: Path) -> list[list[dict]]:
    batches = [path.read_bytes().decode() for path in sorted(batch_dir.iterdir())]
    assert all(batch.endswith("\n") for batch in batches)
    return [[json.loads(line) for line in batch.split("\n")[:-1]] for batch in batches]


def replay_batches(batch_dir: Path) -> dict[tuple, dict]:
    """Apply all recorded batches and return the final documents, keyed by index, type and id."""
    documents = {}
    for lines in map(iter, received(batch_dir)):
        for action in lines:
            if "delete" in action:
                documents.pop(tuple(action["delete"].values()), None)
            else:
                documents[tuple(action["index"].values())] = next(lines)
    return documents
